SELECT *, CASE n_acked WHEN 0 THEN 'pending' WHEN 1 THEN 'done' ELSE 'done_repeatedly' END AS state,
       CASE WHEN n_acked = 0
            THEN floor((epoch_us((SELECT max(received_at) FROM queue_messages)) - epoch_us(sent_at)) / 1e6)::BIGINT
       END AS waiting_seconds
FROM (SELECT message_id, min(sent_at) AS sent_at, count(DISTINCT m.receipt_handle) AS n_deliveries,
             count(DISTINCT a.receipt_handle) AS n_acked, min(acked_at) AS first_acked_at
      FROM queue_messages m LEFT JOIN queue_acks a ON a.receipt_handle = m.receipt_handle
      GROUP BY message_id)
