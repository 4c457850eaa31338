SELECT seq, c.province AS raw_province, coalesce(standard_name, 'Unknown') AS province
FROM (SELECT *, lower(trim(province, chars)) AS spelling FROM raw_customers, (FROM white_space)) c
LEFT JOIN province_aliases USING (spelling)
