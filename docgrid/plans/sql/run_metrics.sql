SELECT ['day_rule', 'day', NULL, 'all'][grouping(upload_day, rule_key) + 1] AS level, upload_day, rule_key,
       count(*) AS n_docs, count(*) FILTER (outcome = 'ok') AS n_ok, count(*) FILTER (outcome = 'partial') AS n_partial,
       count(*) FILTER (outcome = 'failed') AS n_failed,
       count(*) FILTER (outcome = 'ok' AND stored_nothing) AS n_silent,
       coalesce(sum(text_rows), 0)::BIGINT AS text_rows, coalesce(sum(main_rows + small_rows), 0)::BIGINT AS table_rows
FROM (SELECT doc_id, uploaded_at::DATE AS upload_day FROM bucket_objects)
JOIN assign_rule USING (doc_id)
JOIN document_rows USING (doc_id)
GROUP BY ROLLUP (upload_day, rule_key)
