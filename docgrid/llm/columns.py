"""Column expressions shared across operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    monotonically_increasing_id,
    struct,
    transform,
    when,
)

from docgrid.storage import stage


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it in a higher-order array function."""
    return transform(array(value), lambda x: body(x))[0]


def names_of_true(**conditions: Column) -> Column:
    """Return an array with the names of the conditions that are true."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def pack_rows(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack all input columns into a `row` struct to avoid name collisions, and add the working columns."""
    return df.select(
        struct("*").alias("row"),
        *(expr.alias(name) for name, expr in working_cols.items())
    )


def unpack_rows(packed_df: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the columns packed by `pack_rows` and append `result_cols`, which replace columns of the same name."""
    original_cols = (
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in result_cols
    )
    return packed_df.select(
        *(col("row")[name].alias(name) for name in original_cols), *result_cols
    )


def stage_with_keys(df: DataFrame) -> DataFrame:
    """Add a unique `row_key` to distinguish duplicate rows, and stage the result so keys are stable across retries."""
    return stage(df.withColumn("row_key", monotonically_increasing_id()))
