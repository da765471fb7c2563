WITH cells AS (
    SELECT *, unnest(range(len(xs) - 1))::INT AS col_idx
    FROM (SELECT *, unnest(range(len(ys) - 1))::INT AS row_idx FROM ruled_levels)
)
SELECT c.doc_id, c.page, table_id, row_idx, col_idx,
       coalesce(string_agg(nullif(regexp_replace(text, '^[{WS}]+|[{WS}]+$', '', 'g'), ''), ' ' ORDER BY x0, seq), '')
           AS value
FROM cells c
LEFT JOIN (SELECT DISTINCT * FROM text_fragments) f
    ON f.doc_id = c.doc_id AND f.page = c.page
   AND (x0 + x1) / 2 >= xs[col_idx + 1] AND (x0 + x1) / 2 < xs[col_idx + 2]
   AND y0 >= ys[-row_idx - 2] AND y0 < ys[-row_idx - 1]
GROUP BY ALL
