WITH moves AS (
    SELECT sent_at AS moved_at, true AS enters FROM message_ledger
    UNION ALL
    SELECT greatest(sent_at, first_acked_at), false FROM message_ledger WHERE n_acked > 0
)
SELECT *, (sum(n_entered - n_left) OVER (ORDER BY minute_start))::BIGINT AS depth
FROM (SELECT date_trunc('minute', moved_at) AS minute_start,
             count(*) FILTER (enters) AS n_entered, count(*) FILTER (NOT enters) AS n_left
      FROM moves GROUP BY ALL)
