WITH unlisted AS (
    SELECT lower(trim(province, chars)) AS spelling, count(*) AS row_count
    FROM null_missing_tokens, (FROM white_space)
    GROUP BY spelling HAVING spelling <> ''
), distances AS (
    -- DuckDB measures edits in bytes, so each code point is first replaced by one ASCII character.
    SELECT u.spelling, a.spelling AS nearest_alias, standard_name AS suggested_province,
           levenshtein(
               array_to_string([chr(48 + strpos(a.spelling, c)::INT) FOR c IN split(u.spelling, '')], ''),
               array_to_string([chr(48 + strpos(a.spelling, c)::INT) FOR c IN split(a.spelling, '')], '')
           )::INT AS distance
    FROM unlisted u, (FROM province_aliases) a
), nearest AS (
    FROM distances WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY distance, nearest_alias) = 1
)
SELECT spelling, row_count, nearest_alias, distance, suggested_province
FROM unlisted ANTI JOIN province_aliases USING (spelling) LEFT JOIN nearest USING (spelling)
