SELECT doc_id, region, page, area_idx, row_idx, col_idx, rule_key,
       coalesce(string_agg(nullif(text, ''), ' ' ORDER BY x0, seq), '') AS old_value,
       coalesce(string_agg(nullif(corrected, ''), ' ' ORDER BY x0, seq), '') AS new_value
FROM (SELECT *, regexp_replace(translate(printed, '.' || chr(10), ''), '^[{WS}]+|[{WS}]+$', '', 'g') AS corrected
      FROM placed_fragments WHERE strip_text = './n')
GROUP BY ALL
HAVING old_value <> new_value
