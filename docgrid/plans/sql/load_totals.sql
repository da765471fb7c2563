SELECT load_id, coalesce(sum(valor) FILTER (dc = 'D'), 0) AS debitos,
       coalesce(sum(valor) FILTER (dc = 'C'), 0) AS creditos,
       coalesce(sum(taxa), 0) AS taxas, creditos - debitos - taxas AS liquido, min(nr_nota) AS nr_nota
FROM cast_values GROUP BY load_id
