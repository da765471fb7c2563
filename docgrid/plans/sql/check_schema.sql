WITH checked AS (SELECT * FROM load_names SEMI JOIN target_columns USING (target_table))
SELECT doc_id, target_table, '' AS column_name, 'unknown_table' AS problem
FROM load_names ANTI JOIN target_columns USING (target_table)
UNION
SELECT doc_id, target_table, column_name, 'missing'
FROM (SELECT DISTINCT doc_id, target_table FROM checked)
JOIN target_columns USING (target_table) ANTI JOIN checked USING (doc_id, target_table, column_name)
WHERE required
UNION
SELECT doc_id, target_table, column_name, 'unexpected' FROM checked
ANTI JOIN target_columns USING (target_table, column_name)
UNION
SELECT doc_id, target_table, column_name, 'repeated' FROM checked WHERE repeated
