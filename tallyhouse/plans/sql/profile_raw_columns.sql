WITH counted AS (
    SELECT *, count(value) OVER (PARTITION BY table_name, column_name, value) AS frequency
    FROM raw_cells, (FROM white_space)
)
SELECT table_name, column_name, count(seq) AS row_count, count(seq) - count(value) AS missing_count,
       count(DISTINCT value) AS distinct_count,
       count(*) FILTER (trim(value, chars) <> value) AS padded_count,
       max(length(value))::INT AS max_length,
       first(value ORDER BY frequency DESC, value) AS top_value, max(frequency) AS top_count
FROM counted GROUP BY ALL
