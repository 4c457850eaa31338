SELECT unnest(['before', 'after_failure', 'after_retry']) AS phase, table_name,
       unnest([rows_before, rows_before, rows_after]) AS row_count,
       unnest([0, 0, inserted_rows + changed_rows]) AS differing_rows
FROM load_warehouse
