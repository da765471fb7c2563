WITH marked AS (
    SELECT *, uploaded_at > lag(uploaded_at) OVER (PARTITION BY uploader ORDER BY uploaded_at) + INTERVAL 10 MINUTE
               AS starts
    FROM bucket_objects WHERE uploader IS NOT NULL
)
SELECT uploader, min(uploaded_at) AS first_at, max(uploaded_at) AS last_at, count(*) AS n_files,
       count(*) FILTER (size_bytes = 0) AS n_empty, sum(size_bytes)::BIGINT AS total_bytes
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY uploader ORDER BY uploaded_at) AS batch FROM marked)
GROUP BY uploader, batch
