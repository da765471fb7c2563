WITH rejoined AS (
    SELECT doc_id, status AS old_status,
           regexp_extract(string_agg(text, chr(10) ORDER BY page), '(?s)(C/V.*?)\nPosição Ajuste', 1) AS section
    FROM distinct_pages JOIN check_row_widths USING (doc_id)
    WHERE status IN ('width_mismatch', 'no_section') GROUP BY doc_id, status
), measured AS (
    SELECT *, [len(regexp_extract_all(line, '[^{WS}]+')) FOR line IN string_split(section, chr(10)) IF line <> '']
               AS widths
    FROM rejoined
)
SELECT doc_id, old_status,
       CASE WHEN section = '' THEN 'no_section' WHEN len(widths) = 1 THEN 'empty'
            WHEN list_max(widths[2:]) = widths[1] THEN 'ok' ELSE 'width_mismatch' END AS new_status,
       CASE WHEN new_status = 'ok' THEN len(widths) - 1 ELSE 0 END AS n_rows
FROM measured
