WITH pending AS (
    SELECT *, object_key IN (SELECT object_key FROM keyed_deliveries WHERE done AND object_key IS NOT NULL) AS handled
    FROM keyed_deliveries WHERE NOT done
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at, receipt_handle) = 1
)
SELECT message_id, object_key, doc_id,
       CASE WHEN object_key IS NULL THEN 'bad_message' WHEN doc_id IS NULL THEN 'missing'
            WHEN handled THEN 'done_before' ELSE outcome END AS outcome,
       CASE WHEN doc_id IS NULL OR handled THEN 0 ELSE text_rows + main_rows + small_rows END AS n_rows
FROM pending LEFT JOIN document_rows USING (doc_id)
