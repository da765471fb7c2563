SELECT receipt_handle, message_id, object_key, doc_id,
       CASE WHEN object_key IS NULL THEN 'bad_message' WHEN doc_id IS NULL THEN 'missing' ELSE outcome END AS outcome,
       coalesce(text_rows, 0) AS text_rows, coalesce(main_rows, 0) AS main_rows, coalesce(small_rows, 0) AS small_rows
FROM keyed_deliveries LEFT JOIN document_rows USING (doc_id)
