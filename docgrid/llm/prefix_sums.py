"""Distributed prefix sums (running totals) over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, struct

from docgrid.storage import stage


def _sum_before(value: Column, window: WindowSpec) -> Column:
    return coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )


def with_prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    **values: Column
) -> DataFrame:
    """Add a per-group exclusive prefix sum column for each named expression in `values`. Null keys form their own group.

    Rows are range-partitioned, so a large group spans many partitions and only its per-partition totals are
    combined in a single task. Range partitioning samples its input first, so `df` should be cheap to compute twice.
    """
    range_key = struct(*group_cols, spark_partition_id().alias("number"))
    partitioned = stage(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "sort_range", range_key
        )
    )
    group_window = Window.partitionBy(
        *(col("sort_range")[name] for name in group_cols)
    ).orderBy("sort_range.number")
    totals = partitioned.groupBy("sort_range").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    offsets = totals.withColumns(
        {name: _sum_before(col(name), group_window) for name in values}
    )
    range_window = Window.partitionBy("sort_range").orderBy(*order_cols)
    prefix_sums = {
        name: col(name) + _sum_before(value, range_window)
        for name, value in values.items()
    }
    return (
        partitioned.join(offsets, "sort_range")
        .withColumns(prefix_sums)
        .drop("sort_range")
    )
