SELECT data_pregao, mercadoria, n_trades, bought + sold AS volume, turnover FROM daily_trade_summary
