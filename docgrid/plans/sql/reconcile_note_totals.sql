WITH printed AS (
    SELECT load_id, arg_max(net, row_no) FILTER (net IS NOT NULL) AS printed_net
    FROM (SELECT *, try_cast(replace(regexp_extract(
               replace(regexp_replace(liquido, '^[{WS}]+|[{WS}]+$', '', 'g'), '.', ''),
               '^-?\d{1,13}(,\d\d?)?$'), ',', '.') AS DECIMAL(15, 2)) AS net
          FROM stored_summaries)
    GROUP BY load_id
)
SELECT load_id, liquido::DECIMAL(28, 2) AS computed_net, printed_net,
       (printed_net - liquido)::DECIMAL(28, 2) AS difference,
       CASE WHEN t.load_id IS NULL THEN 'no_trades' WHEN p.load_id IS NULL THEN 'no_summary'
            WHEN printed_net IS NULL THEN 'unreadable' WHEN difference = 0 THEN 'match' ELSE 'mismatch' END AS status
FROM load_totals t FULL JOIN printed p USING (load_id)
