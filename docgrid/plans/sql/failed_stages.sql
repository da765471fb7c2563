-- The quarantine of documents, less the explanations.
SELECT doc_id, stage, object_key, reason
FROM (SELECT doc_id, 'decode' AS stage, CASE WHEN size_bytes = 0 THEN 'zero_bytes' ELSE 'undecoded' END AS reason
      FROM bucket_objects ANTI JOIN page_texts USING (doc_id)
      UNION ALL SELECT doc_id, 'text', status FROM check_row_widths WHERE status = 'width_mismatch'
      UNION ALL SELECT doc_id, 'rule', status FROM assign_rule WHERE status <> 'ok'
      UNION ALL SELECT doc_id, region, status FROM region_status WHERE status IN ('ambiguous_columns', 'other_flavor'))
JOIN bucket_objects USING (doc_id)
