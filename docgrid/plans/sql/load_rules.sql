WITH listed AS (
    SELECT *, unnest(range(greatest(len(areas), 1))) AS i FROM rule_regions WHERE valid
), typed AS (
    SELECT *, string_split(areas[i + 1], ',')::DOUBLE[] AS box FROM listed
)
SELECT rule_key, region, i::INT AS area_idx, box[1] AS x1, box[2] AS y1, box[3] AS x2, box[4] AS y2,
       coalesce(list_sort(string_split(cuts[i + 1], ',')::DOUBLE[]), []) AS separators,
       coalesce(own_flavor, flavor) AS flavor, coalesce(own_pages, pages) AS pages, coalesce(fix, true) AS fix_header,
       region <> 'small' OR small_sanitize IS NOT FALSE AS sanitize,
       lower(CASE region WHEN 'main' THEN 'fatura_' || coalesce(name, 'default_main')
                         WHEN 'small' THEN 'fatura_' || coalesce(name, 'default_small') || '_small' END) AS target_table
FROM typed
