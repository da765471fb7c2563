"""Detect columns and tables using only text coordinates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, mode

from docgrid.functions.text import WHITE_SPACE_CLASS
from docgrid.operators import grid
from docgrid.operators.joins import lookup_table
from docgrid.operators.pages import PAGE_KEYS, TOLERANCE, with_lines
from docgrid.operators.rules import REGIONS

# An x position belongs to a column if it has at least this fraction of the layout's peak text coverage.
COLUMN_COVERAGE_THRESHOLD = 0.5

# Coverage differences below this fraction of the peak are treated as noise from shifted pages and wrong labels.
NOISE_COVERAGE_THRESHOLD = 0.02

# Maximum vertical distance (in points) and minimum fraction of aligned pieces for two lines
# to count as rows of the same table.
MAX_ROW_PITCH = 24
ALIGNED_SHARE = 0.6

# Padding, in points, between an inferred area's edges and the text observed in it.
MARGIN = 4


def _running_count(changes: DataFrame, *group_cols: str) -> DataFrame:
    """Return one row per group and `x`, with the net `change` and its cumulative sum as `level`."""
    net_changes = changes.groupBy(*group_cols, "x").agg(F.sum("change").alias("change"))
    return net_changes.selectExpr(
        "*",
        f"sum(change) over (partition by {', '.join(group_cols)} order by x) as level",
    )


def trade_text_coverage(pages: DataFrame) -> DataFrame:
    """Count the documents whose trade-line text covers each horizontal interval.

    Returns (layout, x, width, n_docs), where an interval spans `width` whole points from `x`.
    A trade line is at the height of a standalone 'C' or 'V'. Each document counts once, regardless of length.
    Only interval endpoints produce rows, so text may have any position and width.
    """
    side_pattern = rf"\A[{WHITE_SPACE_CLASS}]*+[CV][{WHITE_SPACE_CLASS}]*+\z"
    trade_pieces_sql = (
        f"filter(pieces, p -> exists(heights, y -> abs(p.y0 - y) <= {TOLERANCE}))"
    )
    edges = (
        pages.selectExpr(
            "*",
            f"explode(array(filter(pieces, p -> p.text rlike r'{side_pattern}').y0)) as heights",
        )
        .selectExpr("layout", "doc_id", f"inline({trade_pieces_sql})")
        .selectExpr(
            "layout",
            "doc_id",
            "stack(2, least(x0, x1) + 0.5d, 1, greatest(x0, x1) + 1.5d, -1) as (x, change)",
        )
        .withColumn("x", expr("x - pmod(x, 1)"))
    )
    doc_coverage = _running_count(edges, "layout", "doc_id")
    transitions = doc_coverage.selectExpr(
        "layout", "x", "int(level > 0) - int(level > change) as change"
    )
    width_sql = "lead(x) over (partition by layout order by x) - x as width"
    return _running_count(transitions.filter("change != 0"), "layout").selectExpr(
        "layout", "x", width_sql, "level as n_docs"
    )


def find_column_separators(coverage: DataFrame) -> DataFrame:
    """Return column separators (layout, sep_idx, x) from `trade_text_coverage` output.

    Each separator is the median of the lowest-coverage positions in the gap between two columns.
    """
    x_window = "over (partition by layout order by x)"
    gap_partition = "partition by layout, valley"
    return (
        coverage.selectExpr("*", "max(n_docs) over (partition by layout) as densest")
        .withColumn(
            "in_column", expr(f"n_docs >= {COLUMN_COVERAGE_THRESHOLD} * densest")
        )
        .selectExpr(
            "*",
            f"count_if(in_column) {x_window} as valley",
            "count_if(in_column) over (partition by layout) as margin",
        )
        .filter("not in_column and valley not in (0, margin)")
        .selectExpr("*", f"min(n_docs) over ({gap_partition}) as emptiest")
        .filter(f"n_docs <= emptiest + {NOISE_COVERAGE_THRESHOLD} * densest")
        .selectExpr(
            "*",
            f"sum(width) over ({gap_partition} order by x) - sum(width) over ({gap_partition}) / 2 as past_middle",
        )
        .filter("past_middle >= 0 and past_middle < width")
        .selectExpr(
            "layout",
            f"row_number() {x_window} - 1 as sep_idx",
            "x + width - past_middle - 0.5d as middle",
        )
        .withColumnRenamed("middle", "x")
    )


def _column_spans(pieces_sql: str) -> str:
    """Build SQL for the (x0, x1) intervals covered by the pieces, sorted left to right with overlaps merged."""
    return f"""
        aggregate(
            sort_array(transform({pieces_sql}, p -> struct(p.x0, p.x1))),
            cast(array() as array<struct<x0: double, x1: double>>),
            (spans, p) -> if(p.x0 <= try_element_at(spans, -1).x1,
                             array_append(slice(spans, 1, size(spans) - 1),
                                          struct(element_at(spans, -1).x0 as x0,
                                                 greatest(element_at(spans, -1).x1, p.x1) as x1)),
                             array_append(spans, p)))
    """


def find_unruled_tables(pages: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per detected table: `table_idx` (top to bottom), area, `separators`, `n_rows` and `pieces`.

    Two consecutive multi-piece lines belong to the same table if they are close and aligned, meaning
    that most pieces horizontally overlap exactly one piece of the line above. A single piece between
    two rows, such as a wrapped cell, neither ends the table nor affects its columns.
    """
    aligned_sql = f"""
        rows[i - 1][0].y0 - line[0].y0 <= {MAX_ROW_PITCH}
        and size(filter(line, p -> size(filter(rows[i - 1], q -> q.x0 <= p.x1 and p.x0 <= q.x1)) = 1))
            >= greatest(2, {ALIGNED_SHARE} * greatest(size(line), size(rows[i - 1])))
    """
    runs_sql = "transform(starts, (at, i) -> slice(rows, at + 1, coalesce(get(starts, i + 1), size(rows)) - at))"
    return (
        with_lines(pages)
        .selectExpr(
            *PAGE_KEYS,
            *extra_cols,
            "pieces",
            "filter(lines, line -> size(line) > 1) as rows",
        )
        .selectExpr(
            "*",
            f"array_compact(transform(rows, (line, i) -> if(i > 0 and {aligned_sql}, null, i))) as starts",
        )
        .selectExpr(
            *PAGE_KEYS,
            *extra_cols,
            "pieces",
            f"posexplode(filter({runs_sql}, run -> size(run) > 1)) as (table_idx, rows)",
        )
        .selectExpr(
            "*",
            f"{_column_spans('flatten(rows)')} as spans",
            f"rows[0][0].y0 + {TOLERANCE} as y1",
            f"array_min(element_at(rows, -1).y0) - {TOLERANCE} as y2",
        )
        .selectExpr(
            *PAGE_KEYS,
            *extra_cols,
            "table_idx",
            f"spans[0].x0 - {TOLERANCE} as x1",
            "y1",
            f"element_at(spans, -1).x1 + {TOLERANCE} as x2",
            "y2",
            "size(rows) as n_rows",
            "size(spans) as n_cols",
            "transform(slice(spans, 2, size(spans)), (span, i) -> (spans[i].x1 + span.x0) / 2) as separators",
            "pieces",
        )
    )


def unruled_cells(pages: DataFrame) -> DataFrame:
    """Return (doc_id, page, table_idx, row_idx, col_idx, value), extracting each detected table as a rule would."""
    tables = find_unruled_tables(pages).withColumns(
        {"pieces": expr(grid.PIECES_IN_AREA_SQL), "strip_text": lit("")}
    )
    return grid.explode_grid(grid.page_grids(tables), *PAGE_KEYS, "table_idx")


def region_examples(pages: DataFrame) -> DataFrame:
    """Return the tables of pages that have exactly one per region: header, main and small, from top to bottom."""
    tables = find_unruled_tables(pages, "layout").drop("pieces")
    n_tables = expr("count(*) over (partition by doc_id, page)")
    return tables.withColumn("n_tables", n_tables).filter(
        col("n_tables") == len(REGIONS)
    )


def infer_extraction_rules(examples: DataFrame) -> DataFrame:
    """Infer one extraction rule per `layout` from materialised `region_examples`, in the hand-written rule format.

    Each region gets its most common column count, median separators, and an area that covers 90%
    of its examples. Each area starts with an empty column, which header promotion drops. The
    main area extends down to the small one to leave room for longer notes.
    """
    region_keys = ["layout", "table_idx"]
    column_counts = examples.groupBy(*region_keys).agg(
        mode("n_cols", deterministic=True).alias("n_cols")
    )
    # Round positions to whole points to limit the memory used by exact percentiles.
    separators = (
        examples.join(lookup_table(column_counts), [*region_keys, "n_cols"])
        .selectExpr("*", "posexplode(separators) as (position, x)")
        .groupBy(*region_keys, "position")
        .agg(
            expr("median(round(x)) as x"),
            *(
                expr(f"floor(percentile(round({edge}), 0.1)) - {MARGIN} as {edge}")
                for edge in ("x1", "y2")
            ),
            *(
                expr(f"ceil(percentile(round({edge}), 0.9)) + {MARGIN} as {edge}")
                for edge in ("x2", "y1")
            ),
        )
    )
    bottom_sql = "coalesce(if(table_idx = 1, lead(y1) over (partition by layout order by table_idx) + 1, null), y2)"
    settings = (
        expr(
            f"collect_list(if(table_idx = {i}, {setting}, null)) as {region}_{setting}"
        )
        for i, region in enumerate(REGIONS)
        for setting in ("areas", "columns")
    )
    return (
        separators.groupBy(*region_keys, "x1", "y1", "x2", "y2")
        .agg(expr("array_join(sort_array(collect_list(x)), ', ') as separators"))
        .selectExpr(
            *region_keys,
            f"concat_ws(',', x1, y1, x2, {bottom_sql}) as areas",
            "concat_ws(', ', x1, separators) as columns",
        )
        .groupBy("layout")
        .agg(*settings)
        .selectExpr(
            "layout as rule_key",
            "layout as name",
            "'stream' as flavor",
            "'all' as pages",
            "* except (layout)",
        )
    )
