WITH cells AS (
    SELECT * FROM (SELECT 'pdf_text' AS target_table, doc_id, row_no, name AS column_name, value FROM load_text_table
                   UNION ALL SELECT target_table, doc_id, row_no, name, value FROM load_region_tables)
    SEMI JOIN keyed_deliveries USING (doc_id)
), malformed AS (
    SELECT DISTINCT doc_id, target_table FROM cells
    GROUP BY doc_id, target_table, row_no, column_name HAVING count(*) > 1 OR column_name = ''
), declared AS (
    SELECT target_table, column_name FROM target_columns WHERE target_table <> 'pdf_text'
    UNION SELECT 'pdf_text', unnest(['C/V', 'Mercadoria', 'Vcto.', 'Qtde.', 'Preço', 'Tipo', 'Valor', 'D/C', 'Taxa'])
), founders AS (
    SELECT doc_id, target_table
    FROM (SELECT DISTINCT doc_id, target_table FROM cells) JOIN keyed_deliveries USING (doc_id)
    ANTI JOIN declared USING (target_table) ANTI JOIN malformed USING (doc_id, target_table)
    QUALIFY row_number() OVER (PARTITION BY target_table ORDER BY received_at, receipt_handle) = 1
), known AS (
    SELECT * FROM declared UNION SELECT target_table, column_name FROM cells JOIN founders USING (doc_id, target_table)
), rejected AS (
    SELECT * FROM malformed
    UNION SELECT doc_id, target_table FROM cells ANTI JOIN known USING (target_table, column_name)
)
SELECT target_table, doc_id, row_no, column_name, value
FROM (SELECT DISTINCT target_table, doc_id, row_no FROM cells ANTI JOIN rejected USING (doc_id, target_table))
JOIN known USING (target_table)
LEFT JOIN cells USING (target_table, doc_id, row_no, column_name)
