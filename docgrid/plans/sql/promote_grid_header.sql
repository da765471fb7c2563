WITH headed AS (
    SELECT *, fix_header AND max(row_idx) OVER (PARTITION BY doc_id, region, page, area_idx) > 0 AS promoted,
           first_value(value) OVER (PARTITION BY doc_id, region, page, area_idx, col_idx ORDER BY row_idx) AS heading,
           first_value(value) OVER (PARTITION BY doc_id, region, page, area_idx ORDER BY row_idx, col_idx) AS corner
    FROM grid_cells JOIN document_regions USING (doc_id, region)
)
SELECT doc_id, region, page, area_idx, row_idx - promoted::INT AS row_idx, col_idx, promoted,
       CASE WHEN promoted THEN heading ELSE col_idx::VARCHAR END AS name, value
FROM headed WHERE NOT promoted OR row_idx > 0 AND heading <> corner
