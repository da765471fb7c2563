SELECT object_key, count(*) AS n_deliveries, count(DISTINCT message_id) AS n_messages,
       min(sent_at) AS first_sent_at, max(received_at) AS last_received_at
FROM keyed_deliveries WHERE object_key IS NOT NULL GROUP BY object_key
