"""Ordered computations over groups too large for one task.

A long document or load is split into blocks of consecutive pages or rows. Most of the work runs
per block; only one small summary row per block is combined across the group.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, when

PAGES_PER_BLOCK = 256
ROWS_PER_BLOCK = 8192

RunningAggregate = tuple[Callable[[Column | str], Column], Column]


def page_block() -> Column:
    """Return the block index for the `page` column. Negative page numbers map to block 0, so it is always first."""
    return F.expr(f"greatest(page, 0) div {PAGES_PER_BLOCK}")


def row_block(row_number_col: str) -> Column:
    """Return the block index for an integer row number column."""
    return F.expr(f"{row_number_col} div {ROWS_PER_BLOCK}")


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    block: Column,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over all preceding rows in each group; they are null for the group's first row.

    Each keyword maps an output column name to (aggregate function, input value). The function must be able to
    merge its own partial results (sum, min or max). `block` must be non-decreasing when sorted by `order`.
    Each block is seeded with the aggregate of the preceding blocks, so no window spans all rows of a group.
    """
    df = df.withColumns(
        {"_block": block} | {name: value for name, (_, value) in aggregates.items()}
    )
    agg_exprs = {name: agg_func(name) for name, (agg_func, _) in aggregates.items()}
    preceding_blocks = (
        Window.partitionBy(*group_cols)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seeds = (
        df.groupBy(*group_cols, "_block")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .withColumns(
            {name: expr.over(preceding_blocks) for name, expr in agg_exprs.items()}
        )
        .dropna(how="all", subset=list(aggregates))
    )
    preceding_rows = (
        Window.partitionBy(*group_cols, "_block")
        .orderBy("_is_row", *order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.withColumn("_is_row", lit(True))
        .unionByName(seeds.withColumn("_is_row", lit(False)), allowMissingColumns=True)
        .withColumns(
            {name: expr.over(preceding_rows) for name, expr in agg_exprs.items()}
        )
        .filter("_is_row")
        .drop("_is_row", "_block")
    )


def last_non_null(value: Column, *order: str) -> RunningAggregate:
    """Build an aggregate for `with_running_aggregates` whose `value` field holds the last preceding non-null value."""
    return F.max, when(value.isNotNull(), struct(*order, value.alias("value")))
