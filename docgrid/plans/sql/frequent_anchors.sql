SELECT regexp_replace(f.text, '^[{WS}]+|[{WS}]+$', '', 'g') AS text, floor(y0 / 20)::INT AS band,
       count(DISTINCT (doc_id, page)) AS approx_pages
FROM text_fragments f WHERE regexp_matches(f.text, '[^{WS}]')
GROUP BY 1, 2
HAVING approx_pages * 50 >= (SELECT count(DISTINCT (doc_id, page)) FROM text_fragments)
