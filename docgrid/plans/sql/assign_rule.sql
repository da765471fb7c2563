SELECT doc_id, coalesce(o.rule_key, 'padrao') AS rule_key,
       CASE WHEN valid THEN 'ok' WHEN NOT valid THEN 'invalid_rule' ELSE 'unknown_rule' END AS status
FROM bucket_objects o LEFT JOIN rule_regions r ON r.rule_key = coalesce(o.rule_key, 'padrao') AND region = 'main'
