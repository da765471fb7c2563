SELECT object_key,
       CASE WHEN o.doc_id IS NULL THEN 'absent' WHEN size_bytes = 0 THEN 'zero_bytes'
            WHEN o.doc_id NOT IN (SELECT doc_id FROM page_texts) THEN 'undecoded' END AS reason,
       o.doc_id, n_messages, first_sent_at
FROM (SELECT object_key, count(DISTINCT message_id) AS n_messages, min(sent_at) AS first_sent_at
      FROM keyed_deliveries WHERE object_key IS NOT NULL GROUP BY ALL)
LEFT JOIN bucket_objects o USING (object_key)
WHERE reason IS NOT NULL
