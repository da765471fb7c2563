SELECT load_id, NULL::BIGINT AS doc_id, * EXCLUDE (load_id) FROM stored_trades
UNION ALL BY NAME
SELECT * FROM main_rows_wide
