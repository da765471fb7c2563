SELECT *, regexp_extract_all(line, '[^{WS}]+') AS tokens,
       CASE WHEN line_no = 0 THEN 'header' WHEN line = '' THEN 'dropped' ELSE 'data' END AS role
FROM (SELECT doc_id, (generate_subscripts(lines, 1) - 1)::INT AS line_no, unnest(lines) AS line
      FROM (SELECT doc_id, string_split(section, chr(10)) AS lines FROM extract_section))
