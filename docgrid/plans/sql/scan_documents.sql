SELECT file_id, file_name, octet_length(content) AS n_bytes, sha256(content) AS sha256,
       CASE WHEN octet_length(content) = 0 THEN 'empty'
            WHEN NOT starts_with(hex(content), hex('%PDF-')) THEN 'not_pdf'
            WHEN NOT regexp_matches(hex(content), hex('%%EOF') || '(0A|0D)*$') THEN 'truncated' ELSE 'pdf' END AS kind,
       min(file_id) OVER (PARTITION BY content) AS first_file_id
FROM pdf_files WHERE regexp_matches(file_name, '\.[pP][dD][fF]$')
