WITH filled AS (
    SELECT doc_id, page, last_value(nr_nota IGNORE NULLS) OVER (PARTITION BY doc_id ORDER BY page) AS nr_nota
    FROM page_note_fields
), marked AS (
    SELECT *, nr_nota IS DISTINCT FROM lag(nr_nota, 1, nr_nota) OVER (PARTITION BY doc_id ORDER BY page) AS breaks
    FROM filled
)
SELECT doc_id, run_no, nr_nota, min(page) AS first_page, max(page) AS last_page, count(*) AS n_pages
FROM (SELECT *, (sum(breaks::INT) OVER (PARTITION BY doc_id ORDER BY page))::INT AS run_no FROM marked)
GROUP BY ALL
