SELECT strftime(insertion_date, '%Y-%m') AS export_month, * FROM stored_trades
