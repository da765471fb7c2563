SELECT receipt_handle, record_idx,
       CASE WHEN json_type(record, '$.eventName') = 'VARCHAR' THEN record ->> '$.eventName' END AS event_name,
       try_strptime(record ->> '$.eventTime', ['%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%SZ']) AS event_time,
       CASE WHEN json_type(record, '$.s3.bucket.name') = 'VARCHAR' THEN record ->> '$.s3.bucket.name' END AS bucket,
       object_key,
       CASE WHEN json_type(record, '$.s3.object.size') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(record ->> '$.s3.object.size' AS BIGINT) END AS size_bytes,
       doc_id
FROM notification_records LEFT JOIN bucket_objects USING (object_key)
