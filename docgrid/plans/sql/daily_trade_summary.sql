SELECT data_pregao, mercadoria, count(*) AS n_trades, count(DISTINCT conta) AS n_accounts,
       coalesce(sum(qtde) FILTER (cv = 'C'), 0)::BIGINT AS bought,
       coalesce(sum(qtde) FILTER (cv = 'V'), 0)::BIGINT AS sold,
       sum(qtde * preco) AS turnover, turnover::DOUBLE / (bought + sold) AS avg_price, min(preco) AS low,
       max(preco) AS high
FROM current_trades
WHERE cv IN ('C', 'V') AND qtde > 0 AND preco > 0 AND data_pregao IS NOT NULL AND mercadoria IS NOT NULL
GROUP BY data_pregao, mercadoria
