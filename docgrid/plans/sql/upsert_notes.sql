WITH kept AS (
    SELECT DISTINCT c.nr_nota AS note, s.*
    FROM stored_trades s JOIN current_trades c USING (load_id, row_no) WHERE c.nr_nota IS NOT NULL
), incoming AS (
    SELECT regexp_replace(nr_nota, '^[{WS}]+|[{WS}]+$', '', 'g') AS note, w.*
    FROM main_rows_wide w JOIN bucket_objects USING (doc_id)
    WHERE note <> ''
    QUALIFY rank() OVER (PARTITION BY note ORDER BY uploaded_at DESC, doc_id DESC) = 1
)
SELECT note, row_no, 'kept' AS action, load_id, NULL::BIGINT AS doc_id, * EXCLUDE (note, row_no, load_id)
FROM kept ANTI JOIN incoming USING (note)
UNION ALL BY NAME
SELECT *, CASE WHEN note IN (SELECT note FROM kept) THEN 'replaced' ELSE 'inserted' END AS action FROM incoming
