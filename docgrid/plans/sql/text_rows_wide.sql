SELECT doc_id, row_no,
       first(value ORDER BY col_idx) FILTER (name = 'C/V') AS cv,
       first(value ORDER BY col_idx) FILTER (name = 'Mercadoria') AS mercadoria,
       first(value ORDER BY col_idx) FILTER (name = 'Vcto.') AS vcto,
       first(value ORDER BY col_idx) FILTER (name = 'Qtde.') AS qtde,
       first(value ORDER BY col_idx) FILTER (name = 'Preço') AS preco,
       first(value ORDER BY col_idx) FILTER (name = 'Tipo') AS tipo,
       first(value ORDER BY col_idx) FILTER (name = 'Valor') AS valor,
       first(value ORDER BY col_idx) FILTER (name = 'D/C') AS dc,
       first(value ORDER BY col_idx) FILTER (name = 'Taxa') AS taxa,
       (count(value) - list_count([cv, mercadoria, vcto, qtde, preco, tipo, valor, dc, taxa]))::INT AS n_other
FROM load_text_table GROUP BY doc_id, row_no
