SELECT o.doc_id, o.object_key, size_bytes,
       CASE WHEN count(message_id) = 0 THEN 'keep_unannounced' WHEN NOT bool_and(done) THEN 'keep_pending'
            WHEN outcome <> 'ok' THEN 'keep_failed' ELSE 'delete' END AS action
FROM bucket_objects o JOIN document_outcome USING (doc_id) LEFT JOIN keyed_deliveries d ON d.doc_id = o.doc_id
GROUP BY o.doc_id, o.object_key, size_bytes, outcome
