"""Jobs that ingest documents from queue notifications and backfill those the queue missed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from docgrid.defaults import RUN_DATE
from docgrid.operators import messages, notifications
from docgrid.operators.joins import join_aggregate
from docgrid.pipeline import ROW_COUNTS, Collection, Ingestion
from docgrid.session import run_concurrently
from docgrid.sinks.cells import CellTables
from docgrid.sinks.warehouse import Warehouse
from docgrid.sources.tables import SCHEMAS, Inputs
from docgrid.storage import stage, temporary_scratch


def _build_ingestion(
    spark: SparkSession, data_dir: str, output: str | None, run_date: date
) -> Ingestion:
    return Ingestion(
        Collection.of_bucket(spark, data_dir),
        CellTables(Warehouse(spark, output), run_date),
    )


def ingest_queue_batch(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Drain the queue: run text and table extraction on each referenced document, and return the delivery ledger.

    Rows are written to `pdf_text` and `targets`, once per document. Every delivery is acknowledged in
    `deliveries` regardless of outcome; those that did not fully succeed are kept in `quarantined_deliveries`.
    A document that did not fully succeed is retried on each notification. No row is stored twice.
    """
    ingestion = _build_ingestion(spark, data_dir, output, run_date)
    with temporary_scratch(spark):
        ingestion.process(Inputs(spark, data_dir)["queue_messages"])
    return ingestion.warehouse.deliveries.read()


def retry_quarantine(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Redeliver a warehouse's quarantined notifications, and return those that still fail.

    Run it after missing pages, objects or rules have arrived. Documents that failed without them are now
    loaded, and their entry in `loaded_documents` is replaced. Documents that were 'ok' are skipped.
    """
    ingestion = _build_ingestion(spark, data_dir, output, run_date)
    with temporary_scratch(spark):
        ingestion.retry_quarantine()
    return ingestion.warehouse.quarantined_deliveries.read()


def ingest_pending(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Resume from earlier runs: process the unacknowledged messages and return the outcome of each.

    A document also referenced by a completed message was already processed and is skipped. Existing and
    then new acknowledgements are appended to the warehouse's `queue_acks`, so a second run is a no-op.
    """
    inputs = Inputs(spark, data_dir)
    ingestion = _build_ingestion(spark, data_dir, output, run_date)
    acks = ingestion.warehouse.table(
        "queue_acks", SCHEMAS["queue_acks"], ("receipt_handle",)
    )
    acks.append(inputs["queue_acks"])

    keys = stage(
        messages.message_keys(
            notifications.with_object_key(inputs["queue_messages"]), acks.read()
        )
    )
    pending = notifications.with_document(
        messages.pending_messages(keys), inputs["bucket_objects"]
    )
    pending = stage(
        join_aggregate(
            pending, messages.object_key_status(keys), ["object_key"], "left"
        )
    )
    loaded = ingestion.load_documents(
        pending.filter("not any_done").select("object_key").distinct()
    ).drop("object_key")
    acks.append(
        pending.selectExpr(
            "receipt_handle", "convert_timezone('UTC', localtimestamp()) as acked_at"
        )
    )

    outcome = """
        case when object_key is null then 'bad_message'
             when doc_id is null then 'missing'
             when any_done then 'done_before'
             else outcome end as outcome
    """
    n_rows = f"coalesce({' + '.join(ROW_COUNTS)}, 0) as n_rows"
    return pending.join(loaded, "doc_id", "left").selectExpr(
        "message_id", "object_key", "doc_id", outcome, n_rows
    )


def backfill_bucket(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Backfill the documents that queue ingestion misses, and report why each was missed.

    They have no notification, appear only in a later record of one, or have a space in their key encoded as '+'.
    """
    ingestion = _build_ingestion(spark, data_dir, output, run_date)
    inputs = Inputs(spark, data_dir)
    missed_objects = stage(
        notifications.unreached_objects(
            inputs["bucket_objects"], inputs["queue_messages"]
        )
    )
    loaded = ingestion.load_documents(missed_objects.select("object_key"))
    return missed_objects.join(
        loaded.select("doc_id", "outcome", *ROW_COUNTS), "doc_id"
    )


def clean_source(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Identify bucket objects that are safe to delete: those processed successfully with no pending messages.

    Nothing is deleted here. The keys go to `keys_to_delete`, and the rest of the listing to `remaining_objects`.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output)
    keys = stage(
        messages.message_keys(
            notifications.with_object_key(inputs["queue_messages"]),
            inputs["queue_acks"],
        )
    )
    action = expr("""
        case when all_done is null then 'keep_unannounced'
             when not all_done then 'keep_pending'
             when outcome != 'ok' then 'keep_failed'
             else 'delete' end as action
    """)
    objects = inputs["bucket_objects"]
    object_actions = stage(
        objects.join(
            Collection.of_bucket(spark, data_dir).reports().select("doc_id", "outcome"),
            "doc_id",
        )
        .join(messages.object_key_status(keys), "object_key", "left")
        .select(*objects.columns, action)
    )
    run_concurrently(
        spark,
        lambda: warehouse.publish(
            "keys_to_delete",
            object_actions.filter("action = 'delete'").select("object_key"),
        ),
        lambda: warehouse.publish(
            "remaining_objects",
            object_actions.filter("action != 'delete'").drop("action"),
        ),
    )
    return object_actions.select("doc_id", "object_key", "size_bytes", "action")
