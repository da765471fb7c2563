SELECT f.doc_id, f.col_idx, f.page, f.name, f.value, count(l.value) AS n_later,
       count(DISTINCT l.value) FILTER (l.value <> f.value) AS n_other_values
FROM stack_page_tables f
LEFT JOIN stack_page_tables l ON l.doc_id = f.doc_id AND l.region = f.region AND l.name = f.name AND l.row_no > 0
WHERE f.region = 'header' AND f.row_no = 0
GROUP BY ALL
