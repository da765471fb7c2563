SELECT doc_id, page, table_id, n_segments, xs[1] AS x_left, xs[-1] AS x_right, ys[1] AS y_bottom, ys[-1] AS y_top,
       (len(ys) - 1)::INT AS n_rows, (len(xs) - 1)::INT AS n_cols
FROM ruled_levels
