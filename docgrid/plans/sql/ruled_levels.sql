-- Each ruled table with its ascending x and y levels.
WITH RECURSIVE segments AS (
    SELECT DISTINCT doc_id, page, seq, least(x0, x1) AS xa, greatest(x0, x1) AS xb, least(y0, y1) AS ya,
           greatest(y0, y1) AS yb
    FROM ruling_lines WHERE (x0 = x1) <> (y0 = y1)
), touching AS (
    SELECT doc_id, page, a.seq, b.seq AS other FROM segments a JOIN segments b USING (doc_id, page)
    WHERE greatest(a.xa - b.xb, b.xa - a.xb, a.ya - b.yb, b.ya - a.yb) <= 2
), reach (doc_id, page, seq, origin) AS (
    SELECT doc_id, page, seq, seq FROM segments
    UNION
    SELECT doc_id, page, other, origin FROM reach JOIN touching USING (doc_id, page, seq) WHERE origin < other
), figures AS (
    SELECT doc_id, page, table_id, count(*) AS n_segments,
           list(DISTINCT xa ORDER BY xa) FILTER (xa = xb) AS all_x,
           list(DISTINCT ya ORDER BY ya) FILTER (ya = yb) AS all_y
    FROM segments
    JOIN (SELECT doc_id, page, seq, min(origin) AS table_id FROM reach GROUP BY ALL) USING (doc_id, page, seq)
    GROUP BY ALL
)
SELECT doc_id, page, table_id, n_segments,
       list_filter(all_x, lambda x, i: i = 1 OR x - all_x[i - 1] > 2) AS xs,
       list_filter(all_y, lambda y, i: i = 1 OR y - all_y[i - 1] > 2) AS ys
FROM figures WHERE len(xs) > 1 AND len(ys) > 1
