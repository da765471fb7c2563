SELECT doc_id, row_no,
       first(value ORDER BY origin, col_idx) FILTER (name = 'cv') AS cv,
       first(value ORDER BY origin, col_idx) FILTER (name = 'mercadoria') AS mercadoria,
       first(value ORDER BY origin, col_idx) FILTER (name = 'vcto') AS vcto,
       first(value ORDER BY origin, col_idx) FILTER (name = 'qtde') AS qtde,
       first(value ORDER BY origin, col_idx) FILTER (name = 'preco') AS preco,
       first(value ORDER BY origin, col_idx) FILTER (name = 'tipo') AS tipo,
       first(value ORDER BY origin, col_idx) FILTER (name = 'valor') AS valor,
       first(value ORDER BY origin, col_idx) FILTER (name = 'dc') AS dc,
       first(value ORDER BY origin, col_idx) FILTER (name = 'taxa') AS taxa,
       first(value ORDER BY origin, col_idx) FILTER (name = 'nr_nota') AS nr_nota,
       first(value ORDER BY origin, col_idx) FILTER (name = 'folha') AS folha,
       first(value ORDER BY origin, col_idx) FILTER (name = 'data_pregao') AS data_pregao,
       first(value ORDER BY origin, col_idx) FILTER (name = 'conta') AS conta,
       insertion_date
FROM load_region_tables WHERE target_table = 'fatura_padrao' GROUP BY ALL
