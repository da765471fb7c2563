SELECT doc_id,
       CASE WHEN header_width IS NULL THEN 'no_section' WHEN n_rows = 0 THEN 'empty'
            WHEN max_width = header_width THEN 'ok' ELSE 'width_mismatch' END AS status,
       * EXCLUDE (doc_id)
FROM (SELECT s.doc_id, len(h.tokens)::INT AS header_width, max(len(d.tokens))::INT AS max_width,
             count(d.line) AS n_rows, count(*) FILTER (len(d.tokens) < len(h.tokens)) AS n_short,
             count(*) FILTER (len(d.tokens) > len(h.tokens)) AS n_wide
      FROM extract_section s
      LEFT JOIN section_lines h ON h.doc_id = s.doc_id AND h.role = 'header'
      LEFT JOIN section_lines d ON d.doc_id = s.doc_id AND d.role = 'data'
      GROUP BY ALL)
