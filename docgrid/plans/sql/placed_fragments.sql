-- Each fragment in each area that holds it, with its row and column and its text before and after stripping.
WITH inside AS (
    SELECT DISTINCT doc_id, rule_key, region, area_idx, page, seq, f.x0, f.x1, (f.x0 + f.x1) / 2 AS x_mid, y0,
           text AS printed, strip_text, separators
    FROM text_fragments f
    JOIN assign_rule USING (doc_id)
    JOIN load_rules a USING (rule_key)
    JOIN extraction_rules USING (rule_key)
    WHERE a.flavor = 'stream' AND regexp_matches(text, '[^{WS}]')
      AND (a.x1 IS NULL OR (f.x0 + f.x1) / 2 BETWEEN a.x1 AND a.x2 AND y0 BETWEEN a.y2 AND a.y1)
      AND (a.pages = 'all' OR list_bool_or([
          page BETWEEN try_cast(string_split(item, '-')[1] AS INT)
                   AND coalesce(try_cast(string_split(item, '-')[-1] AS INT), page)
          FOR item IN string_split(a.pages, ',')]))
), stepped AS (
    SELECT *, lag(y0) OVER (PARTITION BY doc_id, region, page, area_idx ORDER BY y0 DESC) - y0 AS step FROM inside
)
SELECT *, regexp_replace(translate(printed, coalesce(strip_text, ''), ''), '^[{WS}]+|[{WS}]+$', '', 'g') AS text,
       (count(*) FILTER (step > 2) OVER (PARTITION BY doc_id, region, page, area_idx ORDER BY y0 DESC))::INT AS row_idx,
       len([s FOR s IN separators IF s <= x_mid])::INT AS col_idx
FROM stepped
