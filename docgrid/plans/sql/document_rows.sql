-- Each bucket object's outcome and the rows it gives on each path.
SELECT doc_id, outcome, stored_nothing,
       coalesce(text_rows, 0) AS text_rows, coalesce(main_rows, 0) AS main_rows, coalesce(small_rows, 0) AS small_rows
FROM document_outcome
LEFT JOIN (SELECT doc_id, count(DISTINCT row_no) AS text_rows FROM load_text_table GROUP BY ALL) USING (doc_id)
LEFT JOIN (SELECT doc_id, count(DISTINCT row_no) FILTER (region = 'main') AS main_rows,
                  count(DISTINCT row_no) FILTER (region = 'small') AS small_rows
           FROM stack_page_tables GROUP BY ALL) USING (doc_id)
