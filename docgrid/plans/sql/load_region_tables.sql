WITH cells AS (
    SELECT doc_id, region, row_no, 'content' AS origin, col_idx, name, value FROM stack_page_tables
    UNION ALL
    SELECT r.doc_id, r.region, r.row_no, 'header', col_idx, name, value
    FROM (SELECT DISTINCT doc_id, region, row_no FROM stack_page_tables) r
    JOIN stack_page_tables h ON h.doc_id = r.doc_id AND h.region = 'header' AND h.row_no = 0
)
SELECT doc_id, region, row_no, origin, col_idx, target_table, CASE WHEN sanitize THEN clean_name ELSE name END AS name,
       value, TIMESTAMP '2024-12-16' AS insertion_date
FROM cells JOIN document_regions USING (doc_id, region) JOIN clean_texts ON text = name
WHERE region <> 'header'
