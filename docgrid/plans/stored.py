"""Jobs that process the trades and summaries stored by earlier runs."""

from collections.abc import Mapping
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, size

from docgrid.defaults import RUN_DATE, TOTALS
from docgrid.functions.notation import format_amount
from docgrid.operators import reports, trades
from docgrid.session import run_concurrently
from docgrid.sinks import export
from docgrid.sinks.warehouse import Warehouse
from docgrid.sources.tables import SCHEMAS, Inputs
from docgrid.storage import stage

DAILY_LOADS_SQL = """
    SELECT CAST(t.insertion_date AS DATE) AS insertion_day,
           sum(t.n_rows) AS n_rows,
           count(DISTINCT t.load_id) AS n_loads,
           count(DISTINCT t.nr_nota) AS n_notes,
           count(DISTINCT s.load_id) AS n_loads_with_summary
    FROM (SELECT insertion_date, load_id, nr_nota, count(*) AS n_rows
          FROM stored_trades
          WHERE CAST(insertion_date AS DATE) BETWEEN :first_day AND :last_day
          GROUP BY ALL) t
    LEFT JOIN (SELECT /*+ REBALANCE */ DISTINCT load_id FROM stored_summaries) s ON s.load_id = t.load_id
    GROUP BY ALL
"""
DAILY_LOADS_PARAMS = {
    "first_day": date(RUN_DATE.year, 1, 1),
    "last_day": date(RUN_DATE.year, 12, 31),
}

_NEW_SUMMARIES_SQL = """
    SELECT *, 0 AS row_no, string(NULL) AS folha, string(NULL) AS data_pregao, string(NULL) AS conta,
           CAST(:run_date AS TIMESTAMP_NTZ) AS insertion_date
    FROM {totals}
"""


def _read_stored_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir)["stored_trades"]


def _read_typed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return trades.cast_cells(
        trades.deduplicate_rows(_read_stored_trades(spark, data_dir))
    )


def _read_current_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return trades.cast_cells(
        trades.get_current_rows(_read_stored_trades(spark, data_dir))
    ).drop("n_failed")


def cast_values(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Cast the stored cells from strings in Brazilian notation to typed columns and write them to `typed_trades`."""
    return Warehouse(spark, output).publish(
        "typed_trades", _read_typed_trades(spark, data_dir)
    )


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill blank cells: forward-fill contract and maturity, and use defaults for kind and fee."""
    return trades.fill_blanks(_read_stored_trades(spark, data_dir))


def validate_trades(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Validate the stored trades and return one row per data quality rule violation.

    Valid rows are written to `clean_trades` with typed values, invalid rows to `quarantined_trades` with raw values.
    """
    warehouse = Warehouse(spark, output)
    checked_df = trades.with_rule_violations(
        trades.deduplicate_rows(_read_stored_trades(spark, data_dir))
    )
    checked_df = checked_df.withColumn("sound", size("problems") == 0).withColumn(
        "raw", expr("if(sound, null, raw)")
    )
    checked_df = stage(checked_df, "sound")
    _, invalid_df = run_concurrently(
        spark,
        lambda: warehouse.publish(
            "clean_trades", checked_df.filter("sound").drop("sound", "raw", "problems")
        ),
        lambda: warehouse.publish(
            "quarantined_trades",
            checked_df.filter("not sound").select(
                *trades.ROW_KEYS, "raw.*", "insertion_date", "problems"
            ),
        ),
    )
    return invalid_df.select(*trades.ROW_KEYS, explode("problems").alias("problem"))


def find_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trades, distinguishing retried writes and reloaded files from identical lines within a note."""
    return trades.find_duplicate_groups(_read_stored_trades(spark, data_dir))


def current_trades(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Select each note's latest load from the append-only trades and write the typed rows to `current_trades`."""
    return Warehouse(spark, output).publish(
        "current_trades", _read_current_trades(spark, data_dir)
    )


def note_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each note's version history, distinguishing corrections from unchanged reloads."""
    return trades.note_versions(_read_stored_trades(spark, data_dir))


def reconcile_note_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each load's trades with the net total printed in its small table, to detect missing or misread rows."""
    return reports.reconcile_totals(
        _read_typed_trades(spark, data_dir), Inputs(spark, data_dir)["stored_summaries"]
    )


def daily_trade_summary(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Aggregate the current trades into `daily_trade_summary`: volume and prices per day and contract."""
    return Warehouse(spark, output).publish(
        "daily_trade_summary",
        reports.daily_summary(_read_current_trades(spark, data_dir)),
    )


def account_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's daily open position per contract and maturity."""
    return reports.compute_positions(_read_current_trades(spark, data_dir))


def insert_missing_summaries(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Backfill computed totals for loads whose small table was never stored, and return the inserted rows.

    Rows are appended to `summaries`, which is seeded from the stored summaries. A rerun inserts nothing.
    """
    summaries = Warehouse(spark, output).table(
        "summaries", SCHEMAS["stored_summaries"], ("load_id",)
    )
    summaries.append(Inputs(spark, data_dir)["stored_summaries"])
    # Repartition by row key to avoid skew: the join sends all rows of a large load to a single task.
    unmatched_df = (
        _read_stored_trades(spark, data_dir)
        .join(summaries.read(), "load_id", "left_anti")
        .repartition(*trades.ROW_KEYS)
    )
    totals = reports.compute_load_totals(
        trades.cast_cells(trades.deduplicate_rows(unmatched_df))
    )
    totals = totals.withColumns({name: format_amount(col(name)) for name in TOTALS})
    inserted_df = summaries.append(
        spark.sql(_NEW_SUMMARIES_SQL, args={"run_date": run_date}, totals=totals)
    )
    return inserted_df.select("load_id", "row_no", *TOTALS, "nr_nota", "insertion_date")


def query_stored_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    statement: str = DAILY_LOADS_SQL,
    values: Mapping[str, Any] = DAILY_LOADS_PARAMS,
) -> DataFrame:
    """Run a SQL statement over `stored_trades` and `stored_summaries`, binding `values` to its `:name` parameters.

    The default statement returns daily load statistics.
    """
    for name in ("stored_trades", "stored_summaries"):
        Inputs(spark, data_dir)[name].createOrReplaceTempView(name)
    return spark.sql(statement, args=dict(values))


def export_trades(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export the stored trades to `trades_csv`, partitioned by month, and return the rows read back from it."""
    trades_df = _read_stored_trades(spark, data_dir)
    folder = f"{Warehouse(spark, output).root}/trades_csv"
    export.write_monthly_export(trades_df, "insertion_date", folder)
    return export.read_monthly_export(spark, folder, trades_df.schema)
