SELECT min(load_id) AS first_load_id, first(row_no ORDER BY load_id, row_no) AS first_row_no, nr_nota,
       count(*) AS n_rows, count(DISTINCT (load_id, row_no)) AS n_positions, count(DISTINCT load_id) AS n_loads,
       min(insertion_date) AS first_inserted, max(insertion_date) AS last_inserted
FROM stored_trades
GROUP BY cv, mercadoria, vcto, qtde, preco, tipo, valor, dc, taxa, nr_nota, folha, data_pregao, conta
HAVING count(*) > 1
