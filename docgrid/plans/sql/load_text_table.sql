WITH loaded AS (
    SELECT doc_id, tokens, row_number() OVER (PARTITION BY doc_id ORDER BY line_no) - 1 AS row_no
    FROM section_lines JOIN check_row_widths USING (doc_id) WHERE role = 'data' AND status = 'ok'
), headings AS (
    SELECT doc_id, generate_subscripts(tokens, 1) AS place, unnest(tokens) AS name
    FROM section_lines WHERE role = 'header'
)
SELECT doc_id, row_no::INT AS row_no, (place - 1)::INT AS col_idx, name, tokens[place] AS value
FROM loaded JOIN headings USING (doc_id)
