SELECT doc_id, region
FROM (SELECT doc_id, region, page, area_idx, list(name ORDER BY col_idx) AS names
      FROM promote_grid_header WHERE row_idx = 0 GROUP BY ALL)
GROUP BY ALL
HAVING bool_or(list_unique(names) < len(names)) AND count(DISTINCT names) > 1
