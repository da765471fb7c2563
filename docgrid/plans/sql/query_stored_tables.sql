SELECT insertion_date::DATE AS insertion_day, count(*) AS n_rows, count(DISTINCT load_id) AS n_loads,
       count(DISTINCT nr_nota) AS n_notes,
       count(DISTINCT load_id) FILTER (load_id IN (SELECT load_id FROM stored_summaries)) AS n_loads_with_summary
FROM stored_trades WHERE year(insertion_date) = 2024 GROUP BY insertion_day
