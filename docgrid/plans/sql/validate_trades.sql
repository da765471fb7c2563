SELECT * FROM (
    SELECT load_id, row_no, unnest([
        CASE WHEN nr_nota IS NULL THEN 'no_note' END,
        CASE WHEN data_pregao IS NULL THEN 'bad_date' END,
        CASE WHEN (cv IN ('C', 'V')) IS NOT TRUE THEN 'bad_side' END,
        CASE WHEN mercadoria IS NULL THEN 'no_contract' END,
        CASE WHEN (qtde > 0) IS NOT TRUE THEN 'bad_quantity' END,
        CASE WHEN (preco > 0) IS NOT TRUE THEN 'bad_price' END,
        CASE WHEN valor IS NULL THEN 'bad_amount' END,
        CASE WHEN valor <> qtde * preco THEN 'amount_mismatch' END]) AS problem
    FROM cast_values)
WHERE problem IS NOT NULL
