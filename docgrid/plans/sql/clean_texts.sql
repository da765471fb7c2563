-- Names and labels with their clean form. DuckDB lacks NFKD; this covers accents, ordinals and spaces.
SELECT text, lower(regexp_replace(
           regexp_replace(strip_accents(translate(text, 'ºª', 'oa')),
                          '[ \xa0\x{2000}-\x{200a}\x{202f}\x{205f}\x{3000}]', '_', 'g'),
           '[^A-Za-z0-9_]', '', 'g')) AS clean_name
FROM (SELECT name AS text FROM promote_grid_header UNION SELECT value FROM promote_grid_header WHERE region = 'small')
