SELECT doc_id, region,
       (dense_rank() OVER (PARTITION BY doc_id, region ORDER BY page, area_idx, row_idx) - 1)::INT AS row_no,
       col_idx, page, name, value
FROM promote_grid_header ANTI JOIN ambiguous_regions USING (doc_id, region)
