"""Helpers to start streaming queries, write micro-batches idempotently, and await termination."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from docgrid.sinks.table import Table
from docgrid.storage import is_local_mode, temporary_scratch

POLL_SECONDS = 20

# Without a watermark, state grows with the number of keys. Use RocksDB to keep it on disk instead of the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = Lock()


@contextmanager
def _query_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily set defaults for configs that are fixed at a query's first start. Session values take precedence.

    Local mode uses one shuffle partition per core instead of Spark's 200, since AQE cannot coalesce state partitions.
    """
    shuffle_conf = (
        {"spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism}
        if is_local_mode(spark)
        else {}
    )
    missing_conf = {
        name: value
        for name, value in (_STATE_SETTINGS | shuffle_conf).items()
        if not spark.conf.get(name, None)
    }
    for name, value in missing_conf.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in missing_conf:
            spark.conf.unset(name)


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    poll_seconds: int | None,
) -> StreamingQuery:
    """Call an idempotent `handler` on each batch's new or updated rows, then delete the batch's scratch files.

    The query triggers every `poll_seconds`. If that is None, it processes all available data and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(batch_df.sparkSession):
            handler(batch_df, batch_id)

    trigger = (
        {"availableNow": True}
        if poll_seconds is None
        else {"processingTime": f"{poll_seconds} seconds"}
    )
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    with _QUERY_START_LOCK, _query_settings(stream_df.sparkSession):
        return writer.trigger(**trigger).foreachBatch(process_batch).start()


def start_upsert_stream(
    aggregate_df: DataFrame, table: Table, checkpoint_dir: str, poll_seconds: int | None
) -> StreamingQuery:
    """Start a query that upserts a streaming aggregation's updated groups into `table` after each batch."""
    return for_each_batch(
        aggregate_df,
        lambda updates_df, _: table.replace(updates_df),
        checkpoint_dir,
        poll_seconds,
    )


def append_batch_idempotently(table: Table, batch_df: DataFrame, batch_id: int) -> None:
    """Append a batch's rows to a table keyed by `batch_id`. Replaying a batch is a no-op."""
    batch_df = batch_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
    table.append(
        batch_df, lambda existing_df: existing_df.filter(col("batch_id") == batch_id)
    )


def apply_batch_deltas(
    table: Table, deltas_df: DataFrame, measures: list[str], batch_id: int
) -> DataFrame:
    """Add a batch's deltas to the stored measures and return the updated groups, ready to upsert.

    Each group records the last `batch_id` applied to it, so a replayed batch returns no rows.
    """
    return (
        deltas_df.unionByName(table.read(), allowMissingColumns=True)
        .groupBy(*table.key)
        .agg(
            *(F.sum(name).alias(name) for name in measures),
            bool_or(isnull("batch_id")).alias("changed"),
            bool_or(col("batch_id").eqNullSafe(batch_id)).alias("counted"),
        )
        .filter("changed and not counted")
        .withColumn("batch_id", lit(batch_id).cast("bigint"))
    )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = queries
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
