-- The names in each document's load for each target, and whether some row has the name twice.
SELECT doc_id, target_table, name AS column_name, count(*) > count(DISTINCT row_no) AS repeated
FROM load_region_tables GROUP BY ALL
