-- Every element of every body's Records array, with its key decoded.
WITH records AS (
    SELECT receipt_handle, unnest(items) AS record, generate_subscripts(items, 1) - 1 AS record_idx
    FROM (SELECT receipt_handle, json_extract(try_cast(body AS JSON), '$.Records[*]') AS items FROM queue_messages)
), keyed AS (
    SELECT *, CASE WHEN json_type(record, '$.s3.object.key') = 'VARCHAR' THEN record ->> '$.s3.object.key' END
               AS raw_key
    FROM records
), cut AS (
    -- Each part is one character, or the escapes of as much of one UTF-8 sequence as is well formed.
    SELECT *, regexp_extract_all(raw_key,
        '(?is)%(?:c[2-9a-f]|d[0-9a-f])%[89ab][0-9a-f]'
        || '|%(?:e0%[ab]|ed%[89]|e[1-9abcef]%[89ab])[0-9a-f](?:%[89ab][0-9a-f])?'
        || '|%(?:f0%[9ab]|f4%8|f[1-3]%[89ab])[0-9a-f](?:%[89ab][0-9a-f]){0,2}'
        || '|%[0-9a-f]{2}|.') AS parts
    FROM keyed
)
SELECT receipt_handle, record_idx::INT AS record_idx, record, raw_key,
       replace(array_to_string(
           [CASE WHEN length(part) = 1 THEN part ELSE coalesce(try(url_decode(part)), chr(65533)) END
               FOR part IN parts],
           ''), '+(', ' (') AS object_key
FROM cut
