WITH contents AS (
    SELECT doc_id, flatten(list(regexp_extract_all(text, '[^{WS}]+') ORDER BY page)) AS content
    FROM distinct_pages GROUP BY doc_id
)
SELECT doc_id, object_key,
       first_value(doc_id) OVER (PARTITION BY content ORDER BY uploaded_at, doc_id) AS original_doc_id,
       count(*) OVER (PARTITION BY content) AS n_copies
FROM bucket_objects JOIN contents USING (doc_id)
WHERE len(content) > 0
QUALIFY n_copies > 1
