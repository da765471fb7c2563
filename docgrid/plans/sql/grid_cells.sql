WITH cells AS (
    SELECT * EXCLUDE (k), unnest(range(k + 1))::INT AS col_idx
    FROM (SELECT DISTINCT doc_id, region, page, area_idx, row_idx, len(separators) AS k FROM placed_fragments)
)
SELECT doc_id, region, page, area_idx, row_idx, col_idx,
       coalesce(string_agg(nullif(text, ''), ' ' ORDER BY x0, seq), '') AS value
FROM cells LEFT JOIN placed_fragments USING (doc_id, region, page, area_idx, row_idx, col_idx)
GROUP BY ALL
