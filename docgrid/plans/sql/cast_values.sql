WITH cells AS (
    SELECT DISTINCT load_id, row_no, insertion_date,
           nullif(regexp_replace(COLUMNS(* EXCLUDE (load_id, row_no, insertion_date)), '^[{WS}]+|[{WS}]+$', '', 'g'),
               '') AS '\0'
    FROM stored_trades
), parsed AS (
    SELECT *,
           translate(COLUMNS('^(cv|mercadoria|dc)$'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
               AS 'as_\1',
           try_cast(replace(regexp_extract(replace(COLUMNS('^(preco|valor|taxa)$'), '.', ''), '^-?\d{1,13}(,\d\d?)?$'),
               ',', '.')
                    AS DECIMAL(15, 2)) AS 'as_\1',
           try_cast(regexp_extract(replace(qtde, '.', ''), '^-?\d{1,9}$') AS BIGINT) AS as_qtde,
           try_strptime(regexp_extract(COLUMNS('^(vcto|data_pregao)$'), '^(\d\d/\d\d/|\d{4})(19\d\d|20\d\d|2100)$'),
                        ['%d/%m/%Y', '%d%m%Y'])::DATE AS 'as_\1'
    FROM cells
)
SELECT load_id, row_no, as_cv AS cv, as_mercadoria AS mercadoria, as_vcto AS vcto, as_qtde AS qtde, as_preco AS preco,
       tipo, as_valor AS valor, as_dc AS dc, as_taxa AS taxa, nr_nota, as_data_pregao AS data_pregao, conta,
       insertion_date,
       (list_count([p.vcto, p.qtde, p.preco, p.valor, p.taxa, p.data_pregao])
        - list_count([as_vcto, as_data_pregao]) - list_count([as_qtde, as_preco, as_valor, as_taxa]))::INT AS n_failed
FROM parsed p
