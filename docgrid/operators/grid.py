"""Per-page table extraction: crop text to a rule's areas, arrange it in a grid and name the columns."""

from math import inf

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from docgrid.functions.text import WHITE_SPACE_SQL
from docgrid.operators.joins import MAX_LOOKUP_ROWS
from docgrid.operators.pages import document_pages, with_lines
from docgrid.operators.rules import only_areas, with_default_rule

PAGE_TABLE_KEYS = ["doc_id", "region", "page", "area_idx"]

# Maximum number of boxes in the scan filter. Above this, a single enclosing bounding box is used.
MAX_SCAN_BOXES = 32

# Selects pieces whose midpoint and baseline lie in the area (x1, y1, x2, y2), or all pieces if no area is set.
PIECES_IN_AREA_SQL = "if(x1 is null, pieces, filter(pieces, p -> p.y0 >= y2 and p.y0 <= y1 and p.x_mid >= x1 and p.x_mid <= x2))"


def with_areas(pages: DataFrame, compiled_rules: DataFrame, flavor: str) -> DataFrame:
    """Explode each row into one per area matching its `rule_key`, its `page` and the flavor, with the area settings."""
    on_page_sql = "exists(a.page_ranges, r -> page between coalesce(r.first_page, page) and coalesce(r.last_page, page))"
    return pages.join(
        compiled_rules.select("rule_key", "areas"), "rule_key"
    ).selectExpr(
        "* except (areas)",
        f"inline(filter(areas, a -> a.flavor = '{flavor}' and {on_page_sql}))",
    )


def crop_areas(pages: DataFrame, compiled_rules: DataFrame) -> DataFrame:
    """Return one row per page and non-empty 'stream' area, with the area's settings and the `pieces` inside it."""
    return with_areas(pages, compiled_rules, "stream").selectExpr(
        "* except (pieces)",
        f"explode(filter(array({PIECES_IN_AREA_SQL}), found -> size(found) > 0)) as pieces",
    )


def _in_any_area_sql(areas: list[Row]) -> str:
    """Build a SQL predicate for fragments that may fall within the bounds and page ranges of any area."""

    def get_bounding_box(area: Row) -> tuple[float, ...]:
        first_page = min(
            -inf if pages.first_page is None else pages.first_page
            for pages in area.page_ranges
        )
        last_page = max(
            inf if pages.last_page is None else pages.last_page
            for pages in area.page_ranges
        )
        return (
            first_page,
            last_page,
            *(
                (-inf, inf) * 2
                if area.x1 is None
                else (area.y2, area.y1, area.x1, area.x2)
            ),
        )

    def build_box_predicate(bounds: tuple[float, ...]) -> str:
        comparisons = (
            f"{expr} {op}"
            for expr in ("page", "y0", "(x0 + x1) / 2")
            for op in (">=", "<=")
        )
        return " and ".join(
            [
                "true",
                *(
                    f"{cmp} {bound}"
                    for cmp, bound in zip(comparisons, bounds)
                    if abs(bound) < inf
                ),
            ]
        )

    boxes = sorted(set(map(get_bounding_box, areas)))
    if len(boxes) > MAX_SCAN_BOXES:
        boxes = [
            tuple(agg_fn(bounds) for agg_fn, bounds in zip((min, max) * 3, zip(*boxes)))
        ]
    return " or ".join(["false", *map(build_box_predicate, boxes)])


def document_areas(
    documents: DataFrame, fragments: DataFrame, compiled_rules: DataFrame
) -> DataFrame:
    """Apply `crop_areas` to every page, using each document's own rule.

    Text outside all areas, and documents whose rule has no areas, are filtered out before grouping by page.
    """
    documents = with_default_rule(documents).select("doc_id", "rule_key")
    rules = only_areas(compiled_rules, "a.flavor = 'stream'").take(MAX_LOOKUP_ROWS + 1)
    if len(rules) <= MAX_LOOKUP_ROWS:
        documents = documents.filter(
            col("rule_key").isin([rule.rule_key for rule in rules])
        )
        fragments = fragments.filter(
            _in_any_area_sql([area for rule in rules for area in rule.areas])
        )
    return crop_areas(document_pages(fragments, documents), compiled_rules)


def _assign_column_sql(strip_col: str) -> str:
    """Build SQL that assigns piece `p` a column index and removes the characters in `strip_col` from its text."""
    return f"""
        struct(p.x0, p.seq, size(filter(separators, s -> s <= p.x_mid)) as col_idx,
               btrim(translate(p.text, {strip_col}, ''), {WHITE_SPACE_SQL}) as text)
    """


def area_fragments(areas: DataFrame) -> DataFrame:
    """Return one row per piece in `crop_areas` output, with its coordinates, column index and stripped text."""
    passthrough_cols = (*PAGE_TABLE_KEYS, "rule_key", "separators")
    return (
        areas.selectExpr(*passthrough_cols, "strip_text", "explode(pieces) as p")
        .selectExpr(
            *passthrough_cols, "p", f"{_assign_column_sql('strip_text')} as placed"
        )
        .select(*passthrough_cols, "p.x1", "p.x_mid", "p.y0", "placed.*")
    )


def _lines_to_grid(lines_sql: str, strip_col: str = "strip_text") -> Column:
    """Split each line into cells at the `separators`, concatenating each cell's text from left to right.

    Most lines have exactly one piece in every column except the first, and take a fast path.
    """
    return F.expr(f"""
        transform(
            transform({lines_sql}, line -> sort_array(transform(line, p -> {_assign_column_sql(strip_col)}))),
            line -> if(line.col_idx = sequence(1, size(separators)),
                       array_prepend(line.text, ''),
                       transform(sequence(0, size(separators)),
                                 c -> array_join(array_remove(filter(line, p -> p.col_idx = c).text, ''), ' '))))
    """)


def with_grid(tables: DataFrame) -> DataFrame:
    """Add `grid`, the cell values of each row, to tables that have `lines`, `separators` and `strip_text`."""
    return tables.withColumn("grid", _lines_to_grid("lines"))


def page_grids(areas: DataFrame) -> DataFrame:
    """Add `lines` and `grid` to cropped areas, grouping pieces into rows by vertical position."""
    return with_grid(with_lines(areas))


def explode_grid(grids: DataFrame, *keys: str) -> DataFrame:
    """Return (*keys, row_idx, col_idx, value) for every cell of `grid`."""
    # With a non-outer explode, the optimiser infers a size filter that would evaluate the grid twice.
    return grids.selectExpr(
        *keys, "posexplode_outer(grid) as (row_idx, cells)"
    ).selectExpr(*keys, "row_idx", "posexplode(cells) as (col_idx, value)")


def name_columns(grids: DataFrame) -> DataFrame:
    """Return one row per page table, with its `columns` (col_idx, name), its `grid` of data rows and `n_rows`.

    A table is `promoted` if its rule sets `fix_header` and it has more than one row. Its first row then
    becomes the header, and all columns with the first column's name are dropped. Other tables use
    positional column names. A table without columns has no rows. Names and counts are computed
    independently of `grid`, so queries that select only those skip building the cells.
    """
    columns_sql = """
        if(promoted,
           filter(transform(headings, (name, i) -> struct(i as col_idx, name)), c -> c.name != headings[0]),
           transform(headings, (name, i) -> struct(i as col_idx, string(i) as name)))
    """
    return (
        grids.withColumn("promoted", F.expr("fix_header and size(lines) > 1"))
        .withColumn("headings", _lines_to_grid("slice(lines, 1, 1)")[0])
        .withColumn("columns", F.expr(columns_sql))
        .selectExpr(
            *PAGE_TABLE_KEYS,
            "rule_key",
            "target_table",
            "fix_header",
            "sanitize",
            "promoted",
            "columns",
            "if(size(columns) > 0, size(lines) - int(promoted), 0) as n_rows",
            "slice(grid, 1 + int(promoted), if(size(columns) > 0, size(lines), 0)) as grid",
        )
    )


def page_tables(areas: DataFrame) -> DataFrame:
    """Build page tables from cropped areas. See `name_columns` for the output schema."""
    return name_columns(page_grids(areas))


def named_cells(tables: DataFrame, *keys: str) -> DataFrame:
    """Return (*keys, row_idx, col_idx, name, value) for every cell in `page_tables` output."""
    return (
        tables.selectExpr(
            *keys, "columns", "posexplode_outer(grid) as (row_idx, cells)"
        )
        .selectExpr(*keys, "row_idx", "cells", "inline_outer(columns)")
        .filter("row_idx is not null")
        .selectExpr(*keys, "row_idx", "col_idx", "name", "cells[col_idx] as value")
    )


def changed_cells(areas: DataFrame, new_strip: str) -> DataFrame:
    """Return the grid cells whose value changes when `new_strip` replaces the areas' `strip_text`."""
    value_pairs_sql = "zip_with(grid, new_grid, (old_value, new_value) -> arrays_zip(old_value, new_value))"
    grids = page_grids(areas.withColumn("new_strip", lit(new_strip)))
    grids = grids.withColumn("new_grid", _lines_to_grid("lines", "new_strip"))
    return (
        explode_grid(
            grids.withColumn("grid", F.expr(value_pairs_sql)),
            *PAGE_TABLE_KEYS,
            "rule_key",
        )
        .select(
            *PAGE_TABLE_KEYS,
            "row_idx",
            "col_idx",
            "rule_key",
            "value.old_value",
            "value.new_value",
        )
        .filter("old_value != new_value")
    )
