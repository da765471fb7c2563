SELECT * EXCLUDE (fees), (sum(net_qtde) OVER (PARTITION BY conta, mercadoria, vcto ORDER BY data_pregao))::BIGINT
           AS open_qtde, fees
FROM (SELECT conta, mercadoria, vcto, data_pregao, sum(CASE cv WHEN 'C' THEN qtde ELSE -qtde END)::BIGINT AS net_qtde,
             coalesce(sum(taxa), 0)::DECIMAL(25, 2) AS fees
      FROM current_trades
      WHERE cv IN ('C', 'V') AND qtde > 0 AND COLUMNS('conta|mercadoria|vcto|data_pregao') IS NOT NULL
      GROUP BY ALL)
