"""Sessionize incoming uploads into batches per uploader.

A session window would skew all of a high-volume uploader's files into one task, and cannot handle late
files without a watermark. The stream aggregates uploads into fixed time slots instead. A slot is no longer
than the session gap, so it belongs to exactly one batch and batches can be derived from the slots alone.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lag
from pyspark.sql.streaming import StreamingQuery

from docgrid.functions.times import floor_to_minutes, seconds_between
from docgrid.sinks.table import Table
from docgrid.sinks.warehouse import Warehouse
from docgrid.sources.feeds import Feed
from docgrid.sources.tables import Inputs
from docgrid.streaming.runner import POLL_SECONDS, start_upsert_stream, await_queries

GAP_MINUTES = 10


def upload_slots(warehouse: Warehouse) -> Table:
    schema = """
        uploader string, slot timestamp_ntz, first_at timestamp_ntz, last_at timestamp_ntz,
        n_files bigint, n_empty bigint, total_bytes bigint
    """
    return warehouse.table("upload_slots", schema, ("uploader", "slot"))


def start_upload_slots(
    upload_feed: Feed, warehouse: Warehouse, poll_seconds: int | None = POLL_SECONDS
) -> StreamingQuery:
    """Start a query that upserts per-slot aggregates into `upload_slots`, dropping objects with a null uploader."""
    slots_df = (
        upload_feed.read()
        .dropna(subset="uploader")
        .groupBy("uploader", floor_to_minutes("uploaded_at", GAP_MINUTES).alias("slot"))
        .agg(
            expr("min(uploaded_at) as first_at"),
            expr("max(uploaded_at) as last_at"),
            expr("count(*) as n_files"),
            expr("count_if(size_bytes = 0) as n_empty"),
            expr("sum(size_bytes) as total_bytes"),
        )
    )
    return start_upsert_stream(
        slots_df,
        upload_slots(warehouse),
        warehouse.progress_folder("upload_slots"),
        poll_seconds,
    )


def sessionize_uploads(slots_df: DataFrame) -> DataFrame:
    """Merge each uploader's slots into batches. A gap longer than `GAP_MINUTES` starts a new batch."""
    uploader_window = Window.partitionBy("uploader").orderBy("slot")
    gap_seconds = seconds_between(lag("last_at").over(uploader_window), col("first_at"))
    return (
        slots_df.withColumn("starts", gap_seconds > GAP_MINUTES * 60)
        .withColumn("batch", count_if("starts").over(uploader_window))
        .groupBy("uploader", "batch")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *(
                F.sum(name).alias(name)
                for name in ("n_files", "n_empty", "total_bytes")
            ),
        )
        .drop("batch")
    )


def stream_upload_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the bucket's uploads and return each uploader's batches, so related files can be tracked together."""
    warehouse = Warehouse(spark)
    await_queries(
        start_upload_slots(
            Feed.replay(Inputs(spark, data_dir), "bucket_objects"), warehouse, None
        )
    )
    return sessionize_uploads(upload_slots(warehouse).read())
