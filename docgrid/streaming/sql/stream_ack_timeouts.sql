SELECT *, CASE WHEN acked_at IS NULL THEN 'never' ELSE 'late' END AS status
FROM (SELECT receipt_handle, message_id, received_at, min(acked_at) AS acked_at
      FROM queue_messages LEFT JOIN queue_acks USING (receipt_handle) GROUP BY ALL)
WHERE (acked_at <= received_at + INTERVAL 30 SECOND) IS NOT TRUE
