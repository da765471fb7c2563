WITH cells AS (
    SELECT DISTINCT load_id, row_no,
           CASE WHEN regexp_matches(mercadoria, '[^{WS}]') THEN mercadoria END AS contract,
           CASE WHEN regexp_matches(vcto, '[^{WS}]') THEN vcto END AS maturity,
           CASE WHEN regexp_matches(tipo, '[^{WS}]') THEN tipo END AS kind,
           CASE WHEN regexp_matches(taxa, '[^{WS}]') THEN taxa END AS fee
    FROM stored_trades
)
SELECT load_id, row_no,
       last_value(contract IGNORE NULLS) OVER above AS mercadoria, last_value(maturity IGNORE NULLS) OVER above AS vcto,
       coalesce(kind, 'Normal') AS tipo, coalesce(fee, '0,00') AS taxa,
       (list_count([mercadoria, vcto, tipo, taxa]) - list_count([contract, maturity, kind, fee]))::INT AS n_filled
FROM cells
WINDOW above AS (PARTITION BY load_id ORDER BY row_no)
