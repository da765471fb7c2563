"""Watch a drop folder, extract text and tables from each new file, and archive the files that succeed.

Spark's file source identifies files by path only, and skips empty files and names that start with
'_'. To work around this, each poll lists the folder and appends new uploads to an arrival log. The
stream consumes that log and reads the files it references.
"""

from datetime import date
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id, struct
from pyspark.sql.streaming import StreamingQuery

from docgrid import storage
from docgrid.defaults import RUN_DATE
from docgrid.operators.blocks import with_running_aggregates
from docgrid.operators.joins import KeySet
from docgrid.pipeline import store_rows
from docgrid.sinks.table import Table
from docgrid.sinks.warehouse import Warehouse
from docgrid.sources.feeds import BATCH_LIMIT, REPLAY_BATCHES
from docgrid.sources.folder import UPLOAD_KEYS, UPLOAD_SCHEMA, DropFolder
from docgrid.sources.tables import Inputs
from docgrid.streaming.runner import POLL_SECONDS, for_each_batch, await_queries
from docgrid.streaming.service import ExtractionConfig

_ARRIVAL_SCHEMA = f"file_id bigint, file_name string, rule_key string, {UPLOAD_SCHEMA}"
_ARRIVAL_ORDER = ("modified_ns", "path")


def processed_files(warehouse: Warehouse) -> Table:
    outcome_schema = (
        "decode_status string, outcome string, text_rows bigint, table_rows bigint"
    )
    return warehouse.table(
        "processed_files",
        f"file_id bigint, {UPLOAD_SCHEMA}, {outcome_schema}",
        ("file_id",),
    )


def _partition_by_batch(arrivals_df: DataFrame, batch_limit: int) -> DataFrame:
    """Range-partition staged arrivals by modification time so no batch of `batch_limit` rows spans partitions."""
    partitioned_df = storage.stage(
        arrivals_df.repartitionByRange(*_ARRIVAL_ORDER).withColumn(
            "part", spark_partition_id()
        )
    )
    numbered_df = with_running_aggregates(
        partitioned_df, [], _ARRIVAL_ORDER, col("part"), n_older=(F.sum, lit(1))
    )
    batched_df = numbered_df.withColumn(
        "batch", expr(f"coalesce(n_older, 0) div {batch_limit}")
    )
    return batched_df.repartitionByRange("batch").select(arrivals_df.columns)


def _log_arrivals(folder: DropFolder, log_path: str, batch_limit: int) -> None:
    """Append new uploads to the arrival log, writing one file per micro-batch.

    At most one batch is partial, because each batch runs dozens of jobs and reads the output of earlier batches.
    """
    logged_df = folder.spark.read.schema(_ARRIVAL_SCHEMA).parquet(log_path)
    arrivals_df = storage.stage(
        folder.listing().join(logged_df, list(UPLOAD_KEYS), "left_anti")
    )
    if n_arrivals := arrivals_df.count():
        batched_df = (
            arrivals_df.coalesce(1)
            if n_arrivals <= batch_limit
            else _partition_by_batch(arrivals_df, batch_limit)
        )
        writer = batched_df.sortWithinPartitions(*_ARRIVAL_ORDER).write.mode("append")
        writer.option("maxRecordsPerFile", batch_limit).parquet(log_path)


def start_folder_watch(
    folder: DropFolder,
    extraction: ExtractionConfig,
    warehouse: Warehouse,
    *,
    batch_limit: int = BATCH_LIMIT,
    poll_seconds: int | None = POLL_SECONDS,
) -> list[StreamingQuery]:
    """Write each batch's rows, record its files in `processed_files`, and only then archive the successful ones.

    A file re-uploaded under the same name is reprocessed. If its ID comes from its name, its old rows are replaced.
    """
    spark = warehouse.spark
    processed_table = processed_files(warehouse)
    log_path = f"{warehouse.root}/arrivals"

    def process_batch(batch_df: DataFrame, _: int) -> None:
        previous_df = (
            KeySet(batch_df, "file_id")
            .narrow(processed_table.read())
            .select("file_id", struct(*UPLOAD_KEYS).alias("earlier"))
        )
        latest_df = (
            batch_df.groupBy("file_id")
            .agg(expr("max_by(struct(*), (modified_ns, path)) as file"))
            .select("file.*")
        )
        objects_df = latest_df.join(previous_df, "file_id", "left").withColumn(
            "arrival", col("modified_ns")
        )
        objects_df = storage.stage(
            objects_df.withColumnsRenamed(
                {"file_id": "doc_id", "file_name": "object_key"}
            )
        )
        files = extraction.of_files(folder).open(objects_df)
        is_outdated = col("earlier") != struct(*UPLOAD_KEYS)
        results_df = store_rows(
            files, KeySet(objects_df, "doc_id"), extraction.sink(warehouse), is_outdated
        )
        processed_table.replace(
            results_df.selectExpr(
                "*", "doc_id as file_id", "main_rows + small_rows as table_rows"
            )
        )
        folder.archive(results_df.filter("outcome = 'ok'"))

    def poll_folder(*_) -> None:
        _log_arrivals(folder, log_path, batch_limit)

    storage.make_folder(spark, log_path)
    with storage.temporary_scratch(spark):
        poll_folder()
    arrivals_df = (
        spark.readStream.schema(_ARRIVAL_SCHEMA)
        .options(maxFilesPerTrigger=1, maxFileAge="36500d")
        .parquet(log_path)
    )
    queries = [
        for_each_batch(
            arrivals_df,
            process_batch,
            warehouse.progress_folder("folder"),
            poll_seconds,
        )
    ]
    if poll_seconds is not None:
        timer_df = spark.readStream.format("rate").load()
        queries.append(
            for_each_batch(
                timer_df,
                poll_folder,
                storage.new_scratch_path(spark, "clock"),
                poll_seconds,
            )
        )
    return queries


def stream_pdf_folder(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Replay the stored files through a watched scratch folder in micro-batches and return each file's outcome."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark)
    folder = DropFolder.unpack(inputs.on_all_cores("pdf_files"))
    batch_size = max(ceil(inputs["pdf_files"].count() / REPLAY_BATCHES), 1)
    await_queries(
        *start_folder_watch(
            folder,
            ExtractionConfig(inputs, run_date),
            warehouse,
            batch_limit=batch_size,
            poll_seconds=None,
        )
    )
    remaining_df = folder.listing().selectExpr("file_id", "false as cleared")
    return (
        processed_files(warehouse)
        .read()
        .drop(*UPLOAD_KEYS)
        .join(remaining_df, "file_id", "left")
        .fillna(True, ["cleared"])
    )
