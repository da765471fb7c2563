"""Incrementally maintain daily trade totals, retracting a note's rows when a later load supersedes them.

Each batch is aggregated into contributions: what each load of each note adds to each day and contract.
Deltas to the totals are computed only from the contributions of the notes in that batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, struct, when
from pyspark.sql.streaming import StreamingQuery

from docgrid.operators import trades
from docgrid.operators.joins import KeySet, join_aggregate
from docgrid.operators.reports import IS_PRICED
from docgrid.sinks.table import Table
from docgrid.sinks.warehouse import Warehouse
from docgrid.sources.feeds import Feed
from docgrid.sources.tables import Inputs
from docgrid.storage import stage
from docgrid.streaming.runner import (
    POLL_SECONDS,
    apply_batch_deltas,
    append_batch_idempotently,
    for_each_batch,
    await_queries,
)

GROUP_KEYS = ["data_pregao", "mercadoria"]
MEASURES = ["n_trades", "volume", "turnover"]
_TOTALS_SCHEMA = "data_pregao date, mercadoria string, n_trades bigint, volume bigint, turnover decimal(38,2), batch_id bigint"


def daily_totals(warehouse: Warehouse) -> Table:
    """Return the totals table. `batch_id` is the last batch applied to a group; fully retracted groups hold zeros."""
    return warehouse.table("daily_totals", _TOTALS_SCHEMA, tuple(GROUP_KEYS))


def _compute_contributions(trades_df: DataFrame) -> DataFrame:
    """Aggregate trades by note, load and group. Unpriced rows still affect `loaded_at`, so they get null group keys."""
    return (
        trades.cast_cells(trades_df)
        .groupBy(
            "nr_nota",
            "load_id",
            *(expr(f"if({IS_PRICED}, {name}, null) as {name}") for name in GROUP_KEYS),
        )
        .agg(
            expr("max(insertion_date) as loaded_at"),
            expr("count(*) as n_trades"),
            expr("sum(qtde) as volume"),
            expr("cast(sum(qtde * preco) as decimal(38,2)) as turnover"),
        )
    )


def _compute_deltas(contributions_df: DataFrame, batch_id: int) -> DataFrame:
    """Return the contributions that take effect in this batch, plus the superseded ones with negated measures."""
    is_new = col("batch_id") == batch_id
    history_df = KeySet(contributions_df.filter(is_new), "nr_nota").restrict(
        contributions_df, col("load_id")
    )
    load_order = struct("loaded_at", "load_id")
    latest_loads_df = history_df.groupBy("nr_nota").agg(
        F.max(load_order).load_id.alias("load_now"),
        F.max(when(~is_new, load_order)).load_id.alias("load_before"),
    )
    was_applied = ~is_new & col("load_id").eqNullSafe(col("load_before"))
    signed_measures = (
        when(was_applied, -col(name)).otherwise(col(name)).alias(name)
        for name in MEASURES
    )
    changed_df = join_aggregate(history_df, latest_loads_df, ["nr_nota"]).filter(
        expr("load_id = load_now") != was_applied
    )
    null_note_df = contributions_df.filter(is_new & isnull("nr_nota"))
    return (
        changed_df.select(*GROUP_KEYS, *signed_measures)
        .union(null_note_df.select(*GROUP_KEYS, *MEASURES))
        .dropna(subset=GROUP_KEYS)
    )


def start_daily_totals(
    trade_feed: Feed, warehouse: Warehouse, poll_seconds: int | None = POLL_SECONDS
) -> StreamingQuery:
    """Start a query that upserts each batch's changed groups into `daily_totals`. Replaying a batch is a no-op."""
    totals_table = daily_totals(warehouse)
    schema = (
        f"nr_nota string, load_id bigint, loaded_at timestamp_ntz, {_TOTALS_SCHEMA}"
    )
    contributions_table = warehouse.table("load_shares", schema, ("batch_id",))

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        # A replay appends nothing, but must still consume the whole batch so the streaming state is committed.
        append_batch_idempotently(
            contributions_table, stage(_compute_contributions(batch_df)), batch_id
        )
        totals_table.replace(
            apply_batch_deltas(
                totals_table,
                _compute_deltas(contributions_table.read(), batch_id),
                MEASURES,
                batch_id,
            )
        )

    return for_each_batch(
        trades.deduplicate_rows(trade_feed.read()),
        update_totals,
        warehouse.progress_folder("daily_totals"),
        poll_seconds,
    )


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored trades in arbitrary order and return the final totals per day and contract."""
    warehouse = Warehouse(spark)
    await_queries(
        start_daily_totals(
            Feed.replay(Inputs(spark, data_dir), "stored_trades"), warehouse, None
        )
    )
    return daily_totals(warehouse).read().filter("n_trades > 0").drop("batch_id")
