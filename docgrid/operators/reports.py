"""Compute totals, summaries and positions from typed trades."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from docgrid.functions.evaluation import evaluate_once
from docgrid.functions.notation import read_amount

# Predicates for trades that can be booked to a date and contract, and for those that also have a price.
IS_BOOKABLE = "cv in ('C', 'V') and qtde > 0 and data_pregao is not null and mercadoria is not null"
IS_PRICED = f"{IS_BOOKABLE} and preco > 0"


def _filter_trades(trades: DataFrame, condition: str, *extra_columns: str) -> DataFrame:
    """Select the core trade columns and `extra_columns`, then filter by `condition` without re-evaluating them."""
    trade = struct("cv", "qtde", "data_pregao", "mercadoria", *extra_columns)
    return (
        trades.select(evaluate_once(trade).alias("trade"))
        .select("trade.*")
        .filter(condition)
    )


def compute_load_totals(trades: DataFrame) -> DataFrame:
    """Return (load_id, debitos, creditos, taxas, nr_nota, liquido): the expected totals of each load's small table."""
    return (
        trades.groupBy("load_id")
        .agg(
            expr("coalesce(sum(if(dc = 'D', valor, null)), 0) as debitos"),
            expr("coalesce(sum(if(dc = 'C', valor, null)), 0) as creditos"),
            expr("coalesce(sum(taxa), 0) as taxas"),
            expr("min(nr_nota) as nr_nota"),
        )
        .withColumn("liquido", expr("creditos - debitos - taxas"))
    )


def reconcile_totals(trades: DataFrame, summaries: DataFrame) -> DataFrame:
    """Compare each load's computed net amount with the last parseable net amount in its stored small table."""
    computed_totals = compute_load_totals(trades).selectExpr(
        "load_id", "cast(liquido as decimal(28,2)) as computed_net"
    )
    printed_totals = (
        summaries.withColumn("net", read_amount("liquido"))
        .groupBy("load_id")
        .agg(
            expr("max_by(net, if(net is null, null, row_no)) as printed_net"),
            lit(True).alias("has_summary"),
        )
    )
    status_sql = """
        case when computed_net is null then 'no_trades'
             when has_summary is null then 'no_summary'
             when printed_net is null then 'unreadable'
             when printed_net = computed_net then 'match'
             else 'mismatch' end as status
    """
    difference_sql = "cast(printed_net - computed_net as decimal(28,2)) as difference"
    joined = computed_totals.join(printed_totals, "load_id", "full")
    return joined.selectExpr(
        "load_id", "computed_net", "printed_net", difference_sql, status_sql
    )


def daily_summary(trades: DataFrame) -> DataFrame:
    """Aggregate volume and prices per trade date and contract."""
    return (
        _filter_trades(trades, IS_PRICED, "preco", "conta")
        .groupBy("data_pregao", "mercadoria")
        .agg(
            expr("count(*) as n_trades"),
            expr("count(distinct conta) as n_accounts"),
            expr("sum(if(cv = 'C', qtde, 0)) as bought"),
            expr("sum(if(cv = 'V', qtde, 0)) as sold"),
            expr("cast(sum(qtde * preco) as decimal(38,2)) as turnover"),
            expr("double(sum(qtde * preco)) / sum(qtde) as avg_price"),
            expr("min(preco) as low"),
            expr("max(preco) as high"),
        )
    )


def compute_positions(trades: DataFrame) -> DataFrame:
    """Compute the daily net quantity, open position and fees per account, contract and maturity.

    Trades are pre-aggregated by day, so even the busiest account's window partition has at most one row per day.
    """
    position_keys = ["conta", "mercadoria", "vcto"]
    open_quantity = F.sum("net_qtde").over(
        Window.partitionBy(*position_keys).orderBy("data_pregao")
    )
    return (
        _filter_trades(
            trades,
            f"{IS_BOOKABLE} and conta is not null and vcto is not null",
            "conta",
            "vcto",
            "taxa",
        )
        .groupBy(*position_keys, "data_pregao")
        .agg(
            expr("sum(if(cv = 'C', qtde, -qtde)) as net_qtde"),
            expr("coalesce(sum(taxa), 0) as fees"),
        )
        .select(
            *position_keys,
            "data_pregao",
            "net_qtde",
            open_quantity.alias("open_qtde"),
            "fees",
        )
    )
