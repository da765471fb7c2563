SELECT doc_id, CASE WHEN found = '' THEN 'no_section' ELSE 'ok' END AS status, nullif(found, '') AS section
FROM (SELECT doc_id, regexp_extract(text, '(?s)(C/V.*?)\nPosição Ajuste', 1) AS found FROM document_text)
