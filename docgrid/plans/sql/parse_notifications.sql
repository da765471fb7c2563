SELECT m.receipt_handle, message_id,
       CASE WHEN json_type(try_cast(body AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN raw_key IS NULL THEN 'no_key' ELSE 'ok' END AS status,
       raw_key, object_key
FROM queue_messages m
LEFT JOIN notification_records r ON r.receipt_handle = m.receipt_handle AND record_idx = 0
