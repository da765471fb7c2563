SELECT doc_id, count(*) AS n_pages, sum(length(text))::BIGINT AS n_chars, string_agg(text, '' ORDER BY page) AS text
FROM distinct_pages GROUP BY doc_id
