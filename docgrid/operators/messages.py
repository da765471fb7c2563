"""Queue message lifecycle: deliveries, acknowledgements and backlog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    expr,
    floor,
    greatest,
    lit,
    percentile_approx,
    when,
)

from docgrid.functions.times import floor_to_minutes, seconds_between
from docgrid.operators.blocks import with_running_aggregates
from docgrid.operators.joins import join_aggregate

PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def _with_first_ack(deliveries: DataFrame, acks: DataFrame) -> DataFrame:
    first_acks = acks.groupBy("receipt_handle").agg(F.min("acked_at").alias("acked_at"))
    return deliveries.join(first_acks, "receipt_handle", "left")


def message_summaries(deliveries: DataFrame, acks: DataFrame) -> DataFrame:
    """Return (message_id, sent_at, n_deliveries, n_acked, first_acked_at), one row per message."""
    return (
        _with_first_ack(deliveries, acks)
        .groupBy("message_id")
        .agg(
            F.min("sent_at").alias("sent_at"),
            count("*").alias("n_deliveries"),
            count("acked_at").alias("n_acked"),
            F.min("acked_at").alias("first_acked_at"),
        )
    )


def message_states(deliveries: DataFrame, acks: DataFrame) -> DataFrame:
    """Return `message_summaries` with `state` and each pending message's wait time as of the latest delivery overall."""
    wait_seconds = seconds_between(
        col("sent_at"), deliveries.agg(F.max("received_at")).scalar()
    )
    return message_summaries(deliveries, acks).withColumns(
        {
            "state": expr(
                "case n_acked when 0 then 'pending' when 1 then 'done' else 'done_repeatedly' end"
            ),
            "waiting_seconds": when(
                col("n_acked") == 0, floor(wait_seconds).cast("bigint")
            ),
        }
    )


def message_keys(deliveries: DataFrame, acks: DataFrame) -> DataFrame:
    """Aggregate deliveries that include `object_key` to one row per message and key.

    Returns (message_id, object_key, earliest, acked).
    """
    return (
        _with_first_ack(deliveries, acks)
        .groupBy("message_id", "object_key")
        .agg(
            expr("min(struct(received_at, receipt_handle)) as earliest"),
            expr("count(acked_at) > 0 as acked"),
        )
    )


def object_key_status(keys: DataFrame) -> DataFrame:
    """Return (object_key, any_done, all_done) from `message_keys`. A message is done once any delivery is acked."""
    message_status = keys.groupBy("message_id").agg(bool_or("acked").alias("done"))
    return (
        join_aggregate(keys.dropna(subset="object_key"), message_status, ["message_id"])
        .groupBy("object_key")
        .agg(bool_or("done").alias("any_done"), bool_and("done").alias("all_done"))
    )


def pending_messages(keys: DataFrame) -> DataFrame:
    """Return (message_id, receipt_handle, object_key) for the earliest delivery of each unacknowledged message."""
    return (
        keys.groupBy("message_id")
        .agg(
            bool_or("acked").alias("done"),
            expr("min(struct(earliest, object_key)) as delivery"),
        )
        .filter("not done")
        .select("message_id", "delivery.earliest.receipt_handle", "delivery.object_key")
    )


def backlog_by_minute(summaries: DataFrame) -> DataFrame:
    """Return (minute_start, n_entered, n_left, depth) for each minute in which a message entered or left the queue."""
    events_sql = """
        stack(2, sent_at, 1, if(first_acked_at < sent_at, sent_at, first_acked_at), -1) as (happened_at, change)
    """
    counts = (
        summaries.selectExpr(events_sql)
        .dropna(subset="happened_at")
        .groupBy(floor_to_minutes("happened_at").alias("minute_start"))
        .agg(
            expr("count_if(change > 0) as n_entered"),
            expr("count_if(change < 0) as n_left"),
        )
    )
    day = col("minute_start").cast("date")
    counts = with_running_aggregates(
        counts, [], ["minute_start"], day, before=(F.sum, expr("n_entered - n_left"))
    )
    return counts.selectExpr(
        "minute_start",
        "n_entered",
        "n_left",
        "coalesce(before, 0) + n_entered - n_left as depth",
    )


def latency_percentiles(summaries: DataFrame) -> DataFrame:
    """Return approximate percentiles of the latency from send to first acknowledgement, in seconds, per day sent."""
    latency = greatest(
        seconds_between(col("sent_at"), col("first_acked_at")).cast("double"), lit(0.0)
    )
    return (
        summaries.dropna(subset="first_acked_at")
        .groupBy(col("sent_at").cast("date").alias("sent_day"))
        .agg(
            count("*").alias("n_messages"),
            percentile_approx(latency, list(PERCENTILES.values())).alias("found"),
        )
        .select(
            "sent_day",
            "n_messages",
            *(col("found")[i].alias(name) for i, name in enumerate(PERCENTILES))
        )
    )
