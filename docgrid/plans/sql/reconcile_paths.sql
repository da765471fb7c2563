WITH signatures AS (
    SELECT doc_id, is_text, regexp_replace(coalesce(string_agg(value, '' ORDER BY col_idx), ''), '[./n{WS}]', '', 'g')
               AS sign
    FROM (SELECT doc_id, row_no, col_idx, value, true AS is_text FROM load_text_table
          UNION ALL SELECT doc_id, row_no, col_idx, value, false FROM stack_page_tables WHERE region = 'main')
    GROUP BY doc_id, is_text, row_no
)
SELECT doc_id, sum(in_text)::BIGINT AS n_text, sum(in_table)::BIGINT AS n_table,
       sum(least(in_text, in_table))::BIGINT AS n_matched, n_text = n_table AND n_table = n_matched AS agree
FROM (SELECT doc_id, count(*) FILTER (is_text AND sign <> '') AS in_text,
             count(*) FILTER (NOT is_text AND sign <> '') AS in_table
      FROM signatures GROUP BY doc_id, sign)
SEMI JOIN bucket_objects USING (doc_id)
GROUP BY doc_id
