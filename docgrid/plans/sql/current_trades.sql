SELECT * EXCLUDE (n_failed) FROM cast_values
QUALIFY nr_nota IS NULL
     OR load_id = first_value(load_id) OVER (PARTITION BY nr_nota ORDER BY insertion_date DESC, load_id DESC)
