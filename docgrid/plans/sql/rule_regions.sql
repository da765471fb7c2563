-- Each rule once per region, with whether the whole rule is valid.
WITH regional AS (
    SELECT *, 'header' AS region, header_areas AS areas, header_columns AS cuts, header_fix AS fix,
           header_flavor AS own_flavor, header_pages AS own_pages FROM extraction_rules
    UNION ALL SELECT *, 'main', main_areas, main_columns, main_fix, main_flavor, main_pages FROM extraction_rules
    UNION ALL SELECT *, 'small', small_areas, small_columns, small_fix, small_flavor, small_pages FROM extraction_rules
)
SELECT *, bool_and(coalesce(
           flavor IN ('stream', 'lattice') AND coalesce(own_flavor, flavor) IN ('stream', 'lattice')
           AND regexp_full_match(pages || ',', 'all,|( *\d{1,9}(-\d{1,9}|-end)? *,)+')
           AND regexp_full_match(coalesce(own_pages, pages) || ',', 'all,|( *\d{1,9}(-\d{1,9}|-end)? *,)+')
           AND len([a FOR a IN coalesce(areas, [])
                    IF regexp_full_match(a || ',', '( *-?\d+(\.\d+)? *,){4}') IS NOT TRUE]) = 0
           AND len([c FOR c IN coalesce(cuts, [])
                    IF regexp_full_match(c || ',', '( *-?\d+(\.\d+)? *,)+') IS NOT TRUE]) = 0
           AND (len(areas) * len(cuts) = 0 OR len(areas) = len(cuts)) IS NOT FALSE,
       false)) OVER (PARTITION BY rule_key) AS valid
FROM regional
