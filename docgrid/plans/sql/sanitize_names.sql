SELECT name, clean_name, count(DISTINCT doc_id) AS n_docs, count(*) OVER (PARTITION BY clean_name) AS n_spellings
FROM promote_grid_header JOIN clean_texts ON text = name
GROUP BY name, clean_name
