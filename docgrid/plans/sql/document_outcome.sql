WITH statuses AS (
    SELECT a.doc_id, coalesce(w.status, 'unreadable') AS text_status, a.status AS rule_status,
           m.status AS main_status, s.status AS small_status
    FROM assign_rule a
    LEFT JOIN check_row_widths w USING (doc_id)
    JOIN region_status m ON m.doc_id = a.doc_id AND m.region = 'main'
    JOIN region_status s ON s.doc_id = a.doc_id AND s.region = 'small'
)
SELECT *, CASE WHEN text_status IN ('ok', 'empty', 'no_section') AND rule_status = 'ok' THEN 'ok'
               WHEN text_status IN ('ok', 'empty', 'no_section') OR rule_status = 'ok' THEN 'partial'
               ELSE 'failed' END AS outcome,
       text_status <> 'ok' AND main_status <> 'ok' AND small_status <> 'ok' AS stored_nothing
FROM statuses
