-- Each delivery with its key, its document and whether its message is done.
SELECT m.*, p.object_key, o.doc_id,
       bool_or(m.receipt_handle IN (SELECT receipt_handle FROM queue_acks)) OVER (PARTITION BY m.message_id) AS done
FROM queue_messages m
JOIN parse_notifications p USING (receipt_handle)
LEFT JOIN bucket_objects o USING (object_key)
