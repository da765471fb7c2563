WITH tokenised AS (
    SELECT doc_id, page, [regexp_extract_all(line, '[^{WS}]+') FOR line IN string_split(text, chr(10))] AS lines,
           lines[list_position(lines, ['Nr.', 'Nota', 'Folha', 'Data', 'Pregão', 'CONTA']) + 1] AS below,
           CASE WHEN len(below) = 4 THEN below END AS found
    FROM distinct_pages
)
SELECT doc_id, page, found[1] AS nr_nota, found[2] AS folha, found[3] AS data_pregao, found[4] AS conta FROM tokenised
