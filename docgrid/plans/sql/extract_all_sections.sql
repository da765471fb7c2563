WITH stretches AS (
    SELECT doc_id, unnest(found) AS stretch, generate_subscripts(found, 1) - 1 AS section_no
    FROM (SELECT doc_id, regexp_extract_all(text, '(?s).*?C/V.*?\nPosição Ajuste') AS found FROM document_text)
), placed AS (
    SELECT doc_id, section_no, regexp_extract(stretch, '(?s)(C/V.*?)\nPosição Ajuste', 1) AS section,
           sum(length(stretch)) OVER (PARTITION BY doc_id ORDER BY section_no)
               - length(stretch) + instr(stretch, 'C/V') AS first_char
    FROM stretches
), page_ends AS (
    SELECT doc_id, page, sum(length(text)) OVER (PARTITION BY doc_id ORDER BY page) AS last_char FROM distinct_pages
)
SELECT doc_id, section_no::INT AS section_no, min(page) AS start_page,
       len(string_split(section, chr(10))) AS n_lines, section
FROM placed JOIN page_ends USING (doc_id)
WHERE last_char >= first_char
GROUP BY ALL
