SELECT doc_id, object_key,
       CASE WHEN object_key IN (SELECT object_key FROM explode_notifications) THEN 'later_record'
            WHEN object_key IN (SELECT replace(object_key, '+', ' ') FROM parse_notifications) THEN 'plus_for_space'
            ELSE 'unannounced' END AS cause,
       outcome, text_rows, main_rows, small_rows
FROM bucket_objects ANTI JOIN parse_notifications USING (object_key) JOIN document_rows USING (doc_id)
