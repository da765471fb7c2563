SELECT doc_id, region,
       CASE WHEN a.status <> 'ok' THEN 'bad_rule' WHEN flavor <> 'stream' THEN 'other_flavor'
            WHEN ambiguous THEN 'ambiguous_columns' WHEN n_rows IS NULL THEN 'empty' ELSE 'ok' END AS status,
       coalesce(n_tables, 0) AS n_tables, coalesce(n_rows, 0) AS n_rows, target_table
FROM (SELECT *, unnest(['header', 'main', 'small']) AS region FROM assign_rule) a
LEFT JOIN document_regions USING (doc_id, region)
LEFT JOIN (SELECT *, true AS ambiguous FROM ambiguous_regions) USING (doc_id, region)
LEFT JOIN (SELECT doc_id, region, count(DISTINCT (page, area_idx)) AS n_tables FROM grid_cells GROUP BY ALL)
    USING (doc_id, region)
LEFT JOIN (SELECT doc_id, region, count(DISTINCT row_no) AS n_rows FROM stack_page_tables GROUP BY ALL)
    USING (doc_id, region)
