SELECT doc_id, count(page) AS n_pages, max(page) AS last_page,
       count(*) FILTER (NOT regexp_matches(text, '[^{WS}]')) AS n_blank,
       greatest(max(page), 0) - count(*) FILTER (page >= 1) AS n_lost
FROM bucket_objects LEFT JOIN distinct_pages USING (doc_id)
GROUP BY doc_id
