"""Detect and extract tables drawn with ruling lines."""

from itertools import pairwise
from math import ceil, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pandas_udf

from docgrid.operators import grid
from docgrid.operators.pages import PAGE_KEYS, TOLERANCE, page_pieces
from docgrid.operators.rules import with_default_rule

SEGMENTS_PER_CELL = 512


def _flood_fill(
    left: np.ndarray, right: np.ndarray, bottom: np.ndarray, top: np.ndarray
) -> np.ndarray:
    """Label each segment with the lowest index in its connected component, by flood fill over unvisited segments."""
    labels = np.empty(len(left), dtype=np.int32)
    unvisited = np.arange(len(left))
    while unvisited.size:
        root, unvisited = unvisited[0], unvisited[1:]
        labels[root] = root
        frontier = [root]
        while frontier and unvisited.size:
            current = frontier.pop()
            x_gap = np.maximum(
                left[unvisited] - right[current], left[current] - right[unvisited]
            )
            y_gap = np.maximum(
                bottom[unvisited] - top[current], bottom[current] - top[unvisited]
            )
            touches = np.maximum(x_gap, y_gap) <= TOLERANCE
            labels[unvisited[touches]] = root
            frontier.extend(unvisited[touches])
            unvisited = unvisited[~touches]
    return labels


def _partition_into_strips(
    indices: np.ndarray, low: np.ndarray, high: np.ndarray, n_strips: int
) -> list[np.ndarray]:
    """Partition segments into balanced, overlapping strips so that any two touching segments share a strip."""
    split_points = np.sort(low[indices])[:: ceil(len(indices) / n_strips)]
    strip_bounds = pairwise([*np.unique(split_points), np.inf])
    return [
        indices[(low[indices] < end) & (start - high[indices] <= TOLERANCE)]
        for start, end in strip_bounds
    ]


def _label_figures(
    left: np.ndarray, right: np.ndarray, bottom: np.ndarray, top: np.ndarray
) -> np.ndarray:
    """Label one page's segments by figure (connected component).

    Dense pages are split into spatial cells that are flood-filled separately, and the labels are then merged.
    """
    n_strips = ceil(sqrt(len(left) / SEGMENTS_PER_CELL))
    if n_strips == 1:
        return _flood_fill(left, right, bottom, top)
    labels = np.arange(len(left), dtype=np.int32)
    rows = _partition_into_strips(labels, bottom, top, n_strips)
    cells = (
        cell
        for row in rows
        for cell in _partition_into_strips(row, left, right, n_strips)
    )
    edges = np.hstack(
        [
            (cell, cell[_flood_fill(left[cell], right[cell], bottom[cell], top[cell])])
            for cell in cells
        ]
    )
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(labels, edges.max(axis=0), edges.min(axis=0))
        while (labels != labels[labels]).any():
            labels = labels[labels]
        edges = labels[edges]
    return labels


def _label_figures_udf(
    left: pd.Series, right: pd.Series, bottom: pd.Series, top: pd.Series
) -> pd.Series:
    return pd.Series(list(map(_label_figures, left, right, bottom, top)))


def _snap_positions_sql(positions: str) -> str:
    """Build SQL that collapses each run of nearby values in a sorted array to its minimum."""
    return f"filter({positions}, (at, i) -> i = 0 or at - {positions}[i - 1] > {TOLERANCE})"


def find_ruled_tables(ruling_lines: DataFrame) -> DataFrame:
    """Find connected components of ruling lines that have at least two grid lines on each axis.

    Returns (doc_id, page, table_id, n_segments, xs, ys), with the coordinates `xs` and `ys` in ascending order.
    """
    segment_sql = """
        struct(seq, least(x0, x1) as left, greatest(x0, x1) as right, least(y0, y1) as bottom, greatest(y0, y1) as top)
    """
    bound_cols = (f"segments.{side}" for side in ("left", "right", "bottom", "top"))
    return (
        ruling_lines.where("(x0 = x1) != (y0 = y1)")
        .groupBy(*PAGE_KEYS)
        .agg(expr(f"collect_set({segment_sql}) as segments"))
        .withColumn(
            "figures", pandas_udf(_label_figures_udf, "array<int>")(*bound_cols)
        )
        .selectExpr(
            *PAGE_KEYS, "inline(arrays_zip(segments, figures)) as (segment, figure)"
        )
        .groupBy(*PAGE_KEYS, "figure")
        .agg(
            expr("min(segment.seq) as table_id"),
            expr("count(*) as n_segments"),
            expr(
                "sort_array(collect_set(if(segment.left = segment.right, segment.left, null))) as xs"
            ),
            expr(
                "sort_array(collect_set(if(segment.bottom = segment.top, segment.top, null))) as ys"
            ),
        )
        .selectExpr(
            *PAGE_KEYS,
            "table_id",
            "n_segments",
            f"{_snap_positions_sql('xs')} as xs",
            f"{_snap_positions_sql('ys')} as ys",
        )
        .where("size(xs) > 1 and size(ys) > 1")
    )


def table_bounds(tables: DataFrame) -> DataFrame:
    """Return the bounding box and the row and column counts of each table from `find_ruled_tables`."""
    return tables.selectExpr(
        "* except (xs, ys)",
        "array_min(xs) as x_left",
        "array_max(xs) as x_right",
        "array_min(ys) as y_bottom",
        "array_max(ys) as y_top",
        "size(ys) - 1 as n_rows",
        "size(xs) - 1 as n_cols",
    )


def _ruled_tables_with_text(ruling_lines: DataFrame, fragments: DataFrame) -> DataFrame:
    """Return the ruled tables with `lines`, the text pieces of each row from top to bottom."""
    pages = page_pieces(
        fragments.join(
            ruling_lines.select(*PAGE_KEYS).distinct(), PAGE_KEYS, "left_semi"
        )
    )
    lines_sql = """
        transform(sequence(size(ys) - 1, 1, -1), i -> filter(
            coalesce(pieces, array()),
            p -> p.y0 >= ys[i - 1] and p.y0 < ys[i] and p.x_mid >= xs[0] and p.x_mid < element_at(xs, -1)))
    """
    return (
        find_ruled_tables(ruling_lines)
        .join(pages.hint("merge"), PAGE_KEYS, "left")
        .selectExpr("* except (pieces)", f"{lines_sql} as lines")
    )


def _with_grid(tables: DataFrame) -> DataFrame:
    """Build `grid` from `lines`, using the interior vertical grid lines as column separators."""
    return grid.with_grid(
        tables.withColumn("separators", expr("slice(xs, 2, size(xs) - 2)"))
    )


def ruled_cells(ruling_lines: DataFrame, fragments: DataFrame) -> DataFrame:
    """Return (doc_id, page, table_id, row_idx, col_idx, value) for every cell of every ruled table."""
    tables = _ruled_tables_with_text(ruling_lines, fragments).withColumn(
        "strip_text", lit("")
    )
    return grid.explode_grid(_with_grid(tables), *PAGE_KEYS, "table_id")


def ruled_page_tables(
    documents: DataFrame,
    ruling_lines: DataFrame,
    fragments: DataFrame,
    compiled_rules: DataFrame,
) -> DataFrame:
    """Like `grid.page_tables`, but for 'lattice' areas. Each area matches the ruled tables whose centre lies in it.

    An area may match several tables, so `area_idx` here numbers a region's tables on the page,
    ordered by area and then from top to bottom.
    """
    in_area_sql = "(xs[0] + element_at(xs, -1)) / 2 between x1 and x2 and (ys[0] + element_at(ys, -1)) / 2 between y2 and y1"
    area_idx_sql = "row_number() over (partition by doc_id, page, region order by area_idx, -array_max(ys), table_id) - 1"
    doc_rules = with_default_rule(documents).select("doc_id", "rule_key")
    tables = (
        _ruled_tables_with_text(ruling_lines, fragments)
        .join(doc_rules, "doc_id")
        .repartition(*PAGE_KEYS)
    )
    tables = grid.with_areas(tables, compiled_rules, "lattice").where(
        f"x1 is null or {in_area_sql}"
    )
    return grid.name_columns(
        _with_grid(tables.withColumn("area_idx", expr(area_idx_sql)))
    )
