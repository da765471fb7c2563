SELECT load_id, 0 AS row_no, replace(COLUMNS('debitos|creditos|taxas|liquido')::VARCHAR, '.', ',') AS '\0', nr_nota,
       TIMESTAMP '2024-12-16' AS insertion_date
FROM load_totals ANTI JOIN stored_summaries USING (load_id)
