"""Streaming ingestion service: consume notifications, load the referenced documents, and acknowledge each delivery."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial
from threading import Event

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit
from pyspark.sql.streaming import StreamingQuery

from docgrid.defaults import RUN_DATE
from docgrid.operators.pdf import Decoder
from docgrid.operators.rules import compile_rules
from docgrid.pipeline import ROW_COUNTS, Collection, FileBucket, Ingestion, Sink
from docgrid.sinks.cells import CellTables
from docgrid.sinks.warehouse import Warehouse
from docgrid.sinks.wide import WideTables
from docgrid.sources.feeds import Feed
from docgrid.sources.folder import DropFolder
from docgrid.sources.tables import Inputs
from docgrid.storage import temporary_scratch
from docgrid.streaming.runner import POLL_SECONDS, for_each_batch, await_queries


@dataclass(frozen=True)
class ExtractionConfig:
    """Extraction and sink settings. Input tables are re-read for each batch to pick up new uploads and rule changes.

    Rows are stamped with the batch's processing date unless `run_date` is set. `lattice` enables lattice-flavor
    regions, `wide` writes one column per heading instead of one row per cell, and `decoder` decodes raw files.
    """

    inputs: Inputs
    run_date: date | None = None
    rules_table: str = "extraction_rules"
    lattice: bool = False
    wide: bool = False
    decoder: Decoder | None = None

    def of_tables(self) -> Collection:
        return Collection.of_bucket(
            self.inputs.spark,
            self.inputs.folder,
            self.inputs[self.rules_table],
            self.lattice,
        )

    def of_files(self, folder: DropFolder) -> FileBucket:
        return FileBucket(
            folder,
            compile_rules(self.inputs[self.rules_table]),
            self.decoder,
            self.lattice,
        )

    def sink(self, warehouse: Warehouse) -> Sink:
        run_date = self.run_date or date.today()
        return (
            WideTables(warehouse, run_date, self.inputs["target_columns"])
            if self.wide
            else CellTables(warehouse, run_date)
        )

    def ingestion(
        self, warehouse: Warehouse, bucket: DropFolder | None = None
    ) -> Ingestion:
        return Ingestion(
            self.of_files(bucket) if bucket else self.of_tables(), self.sink(warehouse)
        )


def start_service(
    deliveries: Feed,
    extraction: ExtractionConfig,
    warehouse: Warehouse,
    *,
    bucket: DropFolder | None = None,
    poll_seconds: int | None = POLL_SECONDS,
    after_load: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Start a query that ingests each micro-batch of deliveries with the same logic as the batch job.

    Referenced objects are read as raw files from `bucket`, or from the decoded tables if no bucket is given.
    `after_load` is called with the batch ID once the batch's rows are written. If it raises, the service stops
    without acknowledging the batch and reprocesses it on restart.
    """

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        ingestion = extraction.ingestion(warehouse, bucket)
        load_result = ingestion.load(batch_df)
        if after_load:
            after_load(batch_id)
        ingestion.acknowledge(load_result)

    return for_each_batch(
        deliveries.read(),
        ingest_batch,
        warehouse.progress_folder("service"),
        poll_seconds,
    )


def count_stored_rows(warehouse: Warehouse) -> DataFrame:
    """Return (target_table, doc_id, n_rows, n_cells). Cells are not deduplicated, so duplicate writes are visible."""
    columns = ["target_table", "doc_id", "row_no"]
    text_df = warehouse.pdf_text.read().withColumn("target_table", lit("pdf_text"))
    return (
        text_df.select(columns)
        .union(warehouse.targets.read().select(columns))
        .groupBy("target_table", "doc_id")
        .agg(count_distinct("row_no").alias("n_rows"), count("*").alias("n_cells"))
    )


def ingest_queue_stream(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Replay the stored deliveries through the service and return the acknowledged deliveries."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark)
    with temporary_scratch(spark):
        feed = Feed.replay(inputs, "queue_messages")
        await_queries(
            start_service(
                feed, ExtractionConfig(inputs, run_date), warehouse, poll_seconds=None
            )
        )
    return warehouse.deliveries.read()


def ingest_bucket_files(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Replay the deliveries through the service against raw files and return each delivery's outcome.

    Unpacks `ruled_files` into a bucket folder. The latest upload of each referenced file name is read, decoded
    and extracted with both flavors. Each file uses its own rule from `ruled_rules` unless `rule` overrides it.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark)
    extraction = ExtractionConfig(
        inputs, run_date, rules_table="ruled_rules", lattice=True
    )
    with temporary_scratch(spark):
        feed = Feed.replay(inputs, "queue_messages")
        bucket = DropFolder.unpack(inputs.on_all_cores("ruled_files"), rule)
        await_queries(
            start_service(feed, extraction, warehouse, bucket=bucket, poll_seconds=None)
        )
    return (
        warehouse.deliveries.read()
        .join(
            warehouse.loaded_documents.read().select("doc_id", "decode_status"),
            "doc_id",
            "left",
        )
        .selectExpr(
            "receipt_handle",
            "object_key",
            "doc_id as file_id",
            "decode_status",
            "outcome",
            *ROW_COUNTS,
        )
    )


def ingest_wide_tables(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Replay the deliveries into wide tables in the order received and return every stored value.

    `pdf_text` and each target get one column per heading. Loads with a schema mismatch go to `quarantined_loads`.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark)
    extraction = ExtractionConfig(inputs, run_date, wide=True)
    with temporary_scratch(spark):
        feed = Feed.replay(
            inputs, "queue_messages", order=("received_at", "receipt_handle")
        )
        await_queries(start_service(feed, extraction, warehouse, poll_seconds=None))
    return extraction.sink(warehouse).cells()


def ingest_after_restart(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Simulate crash recovery: inject a failure, restart the service, and return the stored row counts.

    The second-to-last batch fails at the worst-case point: after its rows are written but before it is acknowledged.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark)
    failure_injected = Event()

    def inject_failure(batch_id: int) -> None:
        if batch_id == max(feed.n_batches() - 2, 0):
            failure_injected.set()
            raise InterruptedError(
                f"planned stop before batch {batch_id} is acknowledged"
            )

    with temporary_scratch(spark):
        feed = Feed.replay(inputs, "queue_messages")
        start_query = partial(
            start_service,
            feed,
            ExtractionConfig(inputs, run_date),
            warehouse,
            poll_seconds=None,
        )
        try:
            await_queries(start_query(after_load=inject_failure))
        except StreamingQueryException:
            if not failure_injected.is_set():
                raise
        else:
            raise RuntimeError("the service ran to its end without the planned stop")
        await_queries(start_query())
    return count_stored_rows(warehouse)
