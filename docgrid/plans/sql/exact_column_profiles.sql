-- The column profiles, with the true number of distinct values.
SELECT target_table, name, count(*) AS n_cells, count(*) FILTER (value = '') AS n_empty,
       count(try_cast(replace(regexp_extract(
               replace(regexp_replace(value, '^[{WS}]+|[{WS}]+$', '', 'g'), '.', ''),
               '^-?\d{1,13}(,\d\d?)?$'), ',', '.') AS DECIMAL(15, 2))) AS n_numeric,
       max(length(value))::INT AS max_length, count(DISTINCT value) AS n_distinct
FROM load_region_tables GROUP BY ALL
