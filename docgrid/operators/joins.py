"""Join strategies. A DataFrame is marked for broadcast only after its size has been checked."""

from collections.abc import Sequence
from functools import cached_property
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, col, count, expr, octet_length

from docgrid.storage import stage

MAX_BROADCAST_BYTES = 16 << 20
MAX_LOOKUP_ROWS = 10_000
MAX_LISTED_KEYS = 10_000
MAX_LISTED_TEXTS = 200
# Maximum number of (word index, bitmask) rows in a Bloom filter, regardless of the number of keys.
BLOOM_WORDS = 1 << 20


def collect_if_small(rows: DataFrame) -> pa.Table | None:
    """Collect the rows as an Arrow table, or return None if they are too many or too large to embed in a query plan."""
    head = rows.limit(MAX_LOOKUP_ROWS + 1).toArrow()
    return (
        None
        if head.num_rows > MAX_LOOKUP_ROWS
        or (head.num_rows and head.nbytes > MAX_BROADCAST_BYTES)
        else head
    )


def lookup_table(rows: DataFrame) -> DataFrame:
    """Evaluate a configuration table once and mark it for broadcast. Large tables are returned unchanged."""
    collected = collect_if_small(rows)
    return (
        rows
        if collected is None
        else broadcast(rows.sparkSession.createDataFrame(collected, rows.schema))
    )


def fits_broadcast(rows: DataFrame) -> bool:
    return (
        rows.agg(expr("coalesce(sum(octet_length(to_json(struct(*)))), 0)")).first()[0]
        <= MAX_BROADCAST_BYTES
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Like `lookup_table`, but measure the size on the executors and never embed the rows in the query plan."""
    return broadcast(rows) if fits_broadcast(rows) else rows


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], rows_per_task: int
) -> DataFrame:
    """Repartition materialised rows by the keys, targeting at most `rows_per_task` rows per task.

    Highly compressed rows need far more memory to sort or aggregate than their stored size suggests, and would spill.
    """
    n_partitions = max(
        ceil(rows.count() / rows_per_task),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    return rows.repartition(n_partitions, *keys)


def task_count(rows: DataFrame) -> int:
    """Return the number of tasks to use: one per input split of the staged rows, and at least one per core."""
    return max(
        rows.rdd.getNumPartitions(), rows.sparkSession.sparkContext.defaultParallelism
    )


def join_summaries(
    rows: DataFrame, summaries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join staged, tightly packed rows to their block summaries.

    These rows expand heavily downstream, so their stored size would mislead the optimiser into broadcasting
    them or coalescing them into a few partitions. A sort-merge join with a fixed partition count prevents both.
    """
    n_partitions = task_count(rows)
    return rows.repartition(n_partitions, *keys).join(
        summaries.repartition(n_partitions, *keys).hint("merge"), list(keys)
    )


def join_aggregate(
    rows: DataFrame, aggregate: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows with potentially skewed keys to an aggregate over those keys.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle.
    The rebalance hint ensures this, at the cost of an extra shuffle of the small side.
    """
    return rows.join(aggregate.hint("rebalance"), list(keys), how)


def _build_in_filter(column: str, values: list) -> Column | None:
    """Build an IN predicate for the values, or return None if there are too many.

    Parquet checks IN lists against each row group's dictionary, so even scattered keys skip most of a table.
    """
    if len(values) > MAX_LISTED_KEYS:
        return None
    if values and type(values[0]) is int:
        # Build a single SQL string, since `isin` makes a JVM round trip for every value.
        return expr(f"{column} in ({', '.join(f'{value}L' for value in values)})")
    return col(column).isin(values) if len(values) <= MAX_LISTED_TEXTS else None


class KeySet:
    """The distinct non-null values of a column, materialised for filtering large tables."""

    def __init__(self, rows: DataFrame, column: str):
        self.column = column
        keys = rows.select(column).dropna().distinct()
        if (collected := collect_if_small(keys)) is None:
            self.keys = stage(keys)
            row_bytes = octet_length(col(column).cast("string")) + 8
            stats = self.keys.agg(
                count("*"), F.sum(row_bytes), F.min(column), F.max(column)
            )
            self.size, n_bytes, min_key, max_key = stats.first()
            self._is_listed = False
            self._scan_filter = col(column).between(min_key, max_key)
        else:
            self.keys = rows.sparkSession.createDataFrame(collected, keys.schema)
            self.size = collected.num_rows
            n_bytes = collected.nbytes
            values = sorted(collected[column].to_pylist())
            in_filter = _build_in_filter(column, values)
            self._is_listed = in_filter is not None
            self._scan_filter = (
                in_filter
                if self._is_listed
                else col(column).between(values[0], values[-1])
            )
        self.is_small = self._is_listed or n_bytes <= MAX_BROADCAST_BYTES

    def prune(self, rows: DataFrame) -> DataFrame:
        """Filter by the keys or their range, so that predicate pushdown skips files and row groups with no match."""
        return rows.filter(self._scan_filter)

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Filter by key without a shuffle: exactly if the keys can be broadcast, otherwise with a Bloom filter."""
        rows = self.prune(rows)
        if self.is_small:
            return (
                rows
                if self._is_listed
                else rows.join(broadcast(self.keys), self.column, "left_semi")
            )
        word_idx, bitmask = self._bloom_place()
        might_contain = (word_idx == col("_word")) & (
            bitmask.bitwiseAND(col("_bits")) == bitmask
        )
        return rows.join(broadcast(self._bloom_filter), might_contain, "left_semi")

    def _bloom_place(self) -> tuple[Column, Column]:
        """Return a key's word index in the Bloom filter and the bitmask of its three hashes."""
        bit_exprs = (f"shiftleft(1L, hash({seed}, {self.column}))" for seed in range(3))
        return expr(f"pmod(xxhash64({self.column}), {BLOOM_WORDS})"), expr(
            " | ".join(bit_exprs)
        )

    @cached_property
    def _bloom_filter(self) -> DataFrame:
        word_idx, bitmask = self._bloom_place()
        return stage(
            self.keys.groupBy(word_idx.alias("_word")).agg(
                bit_or(bitmask).alias("_bits")
            )
        )

    def restrict(self, rows: DataFrame, block: Column | None = None) -> DataFrame:
        """Return exactly the rows with these keys. If a shuffle is needed, `block` salts the key to limit skew."""
        if self.is_small:
            return self.narrow(rows)
        if block is None:
            return rows.join(self.keys, self.column, "left_semi")
        rows = rows.withColumn("_block", block)
        matched_blocks = (
            rows.select(self.column, "_block").distinct().join(self.keys, self.column)
        )
        return rows.join(matched_blocks, [self.column, "_block"], "left_semi").drop(
            "_block"
        )
