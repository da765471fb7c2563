SELECT rule_key, region, area_idx, col_idx, count(doc_id) AS n_fragments, count(DISTINCT doc_id) AS n_docs,
       count(*) FILTER (len([s FOR s IN separators IF x0 < s AND s < x1]) > 0) AS n_straddling,
       min(x0) AS min_x0, max(x1) AS max_x1
FROM (SELECT rule_key, region, area_idx, unnest(range(len(separators) + 1))::INT AS col_idx
      FROM load_rules WHERE flavor = 'stream')
LEFT JOIN placed_fragments USING (rule_key, region, area_idx, col_idx)
GROUP BY ALL
