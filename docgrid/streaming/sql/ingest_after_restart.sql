SELECT target_table, doc_id, count(DISTINCT row_no) AS n_rows, count(*) AS n_cells
FROM (SELECT 'pdf_text' AS target_table, doc_id, row_no FROM load_text_table
      UNION ALL SELECT target_table, doc_id, row_no FROM load_region_tables)
SEMI JOIN keyed_deliveries USING (doc_id)
GROUP BY ALL
