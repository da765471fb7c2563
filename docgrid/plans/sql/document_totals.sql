WITH small AS (
    SELECT * FROM stack_page_tables JOIN document_regions USING (doc_id, region) WHERE region = 'small'
), pairs AS (
    SELECT doc_id, name AS label, value FROM small WHERE fix_header
    UNION ALL
    SELECT doc_id, a.value, b.value FROM small a JOIN small b USING (doc_id, row_no)
    WHERE NOT a.fix_header AND a.col_idx = 1 AND b.col_idx = 2
), amounts AS (
    SELECT doc_id, clean_name, value,
           try_cast(replace(regexp_extract(
               replace(regexp_replace(value, '^[{WS}]+|[{WS}]+$', '', 'g'), '.', ''),
               '^-?\d{1,13}(,\d\d?)?$'), ',', '.') AS DECIMAL(15, 2)) AS amount
    FROM pairs JOIN clean_texts ON text = label
    WHERE clean_name IN ('debitos', 'creditos', 'taxas', 'liquido')
)
SELECT doc_id,
       sum(amount) FILTER (clean_name = 'debitos')::DECIMAL(25, 2) AS debitos,
       sum(amount) FILTER (clean_name = 'creditos')::DECIMAL(25, 2) AS creditos,
       sum(amount) FILTER (clean_name = 'taxas')::DECIMAL(25, 2) AS taxas,
       sum(amount) FILTER (clean_name = 'liquido')::DECIMAL(25, 2) AS liquido,
       count(*) FILTER (value <> '' AND amount IS NULL) AS n_unreadable
FROM (SELECT DISTINCT doc_id FROM small) LEFT JOIN amounts USING (doc_id)
GROUP BY doc_id
