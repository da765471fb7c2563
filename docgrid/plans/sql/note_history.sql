WITH loads AS (
    SELECT nr_nota, load_id, max(insertion_date) AS loaded_at,
           list(to_json((cv, mercadoria, vcto, qtde, preco))::VARCHAR ORDER BY row_no) AS content
    FROM cast_values WHERE nr_nota IS NOT NULL GROUP BY ALL
), marked AS (
    SELECT *, content IS DISTINCT FROM lag(content) OVER (PARTITION BY nr_nota ORDER BY loaded_at, load_id) AS starts
    FROM loads
), versions AS (
    SELECT nr_nota, version, max(load_id) FILTER (starts) AS load_id, min(loaded_at) AS valid_from,
           max(len(content)) AS n_rows, count(*) AS n_loads
    FROM (SELECT *, (sum(starts::INT) OVER (PARTITION BY nr_nota ORDER BY loaded_at, load_id))::INT AS version
    FROM marked)
    GROUP BY nr_nota, version
)
SELECT nr_nota, version, load_id, valid_from, lead(valid_from) OVER (PARTITION BY nr_nota ORDER BY version) AS valid_to,
       n_rows, n_loads
FROM versions
