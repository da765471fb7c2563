"""Jobs that parse and monitor the notification queue."""

from pyspark.sql import DataFrame, SparkSession

from docgrid.operators import messages, notifications
from docgrid.sinks.warehouse import Warehouse
from docgrid.sources.tables import Inputs
from docgrid.storage import stage


def parse_notifications(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Extract and decode the object key from each delivery's first record.

    Message bodies without a key are flagged and written to `quarantined_bodies` for inspection.
    """
    parsed_df = notifications.with_object_key(Inputs(spark, data_dir)["queue_messages"])
    parsed_df = stage(
        parsed_df.selectExpr("* except (body)", "if(status = 'ok', null, body) as body")
    )
    Warehouse(spark, output).publish(
        "quarantined_bodies",
        parsed_df.filter("status != 'ok'").select(
            "receipt_handle", "message_id", "status", "body"
        ),
    )
    return parsed_df.select(
        "receipt_handle", "message_id", "status", "raw_key", "object_key"
    )


def explode_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode all records in each delivery, not just the first, into typed rows joined to their bucket object."""
    inputs = Inputs(spark, data_dir)
    return notifications.with_document(
        notifications.all_records(inputs["queue_messages"]), inputs["bucket_objects"]
    )


def missing_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents referenced by notifications that are missing from the bucket, empty or never decoded."""
    inputs = Inputs(spark, data_dir)
    deliveries = notifications.with_object_key(inputs["queue_messages"])
    return notifications.missing_objects(
        deliveries, inputs["bucket_objects"], inputs["page_texts"]
    )


def message_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each message's state: pending, processed, or processed more than once and possibly stored twice."""
    inputs = Inputs(spark, data_dir)
    return messages.message_states(inputs["queue_messages"], inputs["queue_acks"])


def queue_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the queue backlog per minute, to show outages and consumer lag."""
    inputs = Inputs(spark, data_dir)
    return messages.backlog_by_minute(
        messages.message_summaries(inputs["queue_messages"], inputs["queue_acks"])
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and tail latency from sending a message to acknowledging it."""
    inputs = Inputs(spark, data_dir)
    return messages.latency_percentiles(
        messages.message_summaries(inputs["queue_messages"], inputs["queue_acks"])
    )
