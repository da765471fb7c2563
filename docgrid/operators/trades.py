"""Clean the stored trades: type casting, blank filling, validation, deduplication and versioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnull,
    lit,
    min_by,
    struct,
    to_json,
    when,
    zeroifnull,
)

from docgrid.defaults import CELLS
from docgrid.functions.digests import row_digest, sequence_digest
from docgrid.functions.notation import read_amount, read_date, read_quantity
from docgrid.functions.text import ascii_upper, has_text, trimmed_or_null
from docgrid.operators.blocks import last_non_null, with_running_aggregates, row_block
from docgrid.operators.joins import join_aggregate
from docgrid.storage import stage

ROW_KEYS = ["load_id", "row_no"]


def _read_code(text: Column | str) -> Column:
    return ascii_upper(trimmed_or_null(text))


# The parser for each trade column, and the columns for which parsing can fail.
_READERS = {
    "cv": _read_code,
    "mercadoria": _read_code,
    "vcto": read_date,
    "qtde": read_quantity,
    "preco": read_amount,
    "tipo": trimmed_or_null,
    "valor": read_amount,
    "dc": _read_code,
    "taxa": read_amount,
    "nr_nota": trimmed_or_null,
    "data_pregao": read_date,
    "conta": trimmed_or_null,
}
_FALLIBLE_COLUMNS = ("vcto", "qtde", "preco", "valor", "taxa", "data_pregao")

# Conditions a typed trade must satisfy, keyed by the violation reported on failure.
DATA_RULES = {
    "no_note": "nr_nota is not null",
    "bad_date": "data_pregao is not null",
    "bad_side": "cv in ('C', 'V')",
    "no_contract": "mercadoria is not null",
    "bad_quantity": "qtde > 0",
    "bad_price": "preco > 0",
    "bad_amount": "valor is not null",
    "amount_mismatch": "(valor = qtde * preco) is not false",
}

# A blank in the first two columns means "same as the previous row"; the other two have a default.
FORWARD_FILL_COLUMNS = ("mercadoria", "vcto")
CELL_DEFAULTS = {"tipo": "Normal", "taxa": "0,00"}


def deduplicate_rows(trades: DataFrame) -> DataFrame:
    """Drop duplicate rows caused by retried writes."""
    return trades.dropDuplicates(ROW_KEYS)


def cast_cells(trades: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Cast the cells to their types and add `n_failed`, the number of non-blank cells that failed to parse."""
    n_non_blank = sum(has_text(name).cast("int") for name in _FALLIBLE_COLUMNS)
    n_parsed = sum(col(name).isNotNull().cast("int") for name in _FALLIBLE_COLUMNS)
    cells = (parse(name).alias(name) for name, parse in _READERS.items())
    rows = trades.select(
        *ROW_KEYS,
        *cells,
        "insertion_date",
        n_non_blank.alias("n_filled"),
        *extra_columns,
    )
    return rows.withColumn("n_failed", col("n_filled") - n_parsed).drop("n_filled")


def with_rule_violations(trades: DataFrame) -> DataFrame:
    """Return the typed rows with their `raw` cells and `problems`, the data rules they violate."""
    rule_checks = ", ".join(
        f"if({condition}, null, '{violation}')"
        for violation, condition in DATA_RULES.items()
    )
    violations = expr(f"array_compact(array({rule_checks}))")
    return cast_cells(trades, struct(*CELLS).alias("raw")).withColumn(
        "problems", violations
    )


def fill_blanks(trades: DataFrame) -> DataFrame:
    """Forward-fill `FORWARD_FILL_COLUMNS` within each load, apply `CELL_DEFAULTS`, and count the filled cells."""
    columns = (*FORWARD_FILL_COLUMNS, *CELL_DEFAULTS)
    rows = trades.select(
        *ROW_KEYS, *(when(has_text(name), col(name)).alias(name) for name in columns)
    ).distinct()
    last_values = {
        f"{name}_above": last_non_null(col(name), "row_no")
        for name in FORWARD_FILL_COLUMNS
    }
    fallbacks = {name: col(f"{name}_above.value") for name in FORWARD_FILL_COLUMNS}
    fallbacks |= {name: lit(value) for name, value in CELL_DEFAULTS.items()}
    fill_flags = (
        (isnull(name) & fallback.isNotNull()).cast("int")
        for name, fallback in fallbacks.items()
    )
    return with_running_aggregates(
        rows, ["load_id"], ["row_no"], row_block("row_no"), **last_values
    ).select(
        *ROW_KEYS,
        *(coalesce(name, fallback).alias(name) for name, fallback in fallbacks.items()),
        sum(fill_flags).alias("n_filled"),
    )


def find_duplicate_groups(trades: DataFrame) -> DataFrame:
    """Return one row per group of rows with identical cells. Only a digest of the cells is shuffled."""
    return (
        trades.groupBy(row_digest(*CELLS).alias("digest"), "nr_nota", "load_id")
        .agg(
            F.min("row_no").alias("row_no"),
            count("*").alias("n_rows"),
            count_distinct("row_no").alias("n_positions"),
            F.min("insertion_date").alias("first_inserted"),
            F.max("insertion_date").alias("last_inserted"),
        )
        .groupBy("digest", "nr_nota")
        .agg(
            F.min("load_id").alias("first_load_id"),
            min_by("row_no", "load_id").alias("first_row_no"),
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_positions").alias("n_positions"),
            count("*").alias("n_loads"),
            F.min("first_inserted").alias("first_inserted"),
            F.max("last_inserted").alias("last_inserted"),
        )
        .filter("n_rows > 1")
        .selectExpr(
            "first_load_id",
            "first_row_no",
            "* except (digest, first_load_id, first_row_no)",
        )
    )


def with_note(rows: DataFrame) -> DataFrame:
    """Add `note`, the trimmed note number, null if blank."""
    return rows.withColumn("note", trimmed_or_null("nr_nota"))


def get_current_rows(trades: DataFrame) -> DataFrame:
    """Return the raw rows of each note's latest load and those without a note, deduplicated and with `note` added."""
    rows = with_note(trades)
    latest_loads = rows.groupBy("note").agg(
        expr("max(struct(insertion_date, load_id)).load_id as load_id"),
        lit(True).alias("is_latest"),
    )
    current_rows = rows.join(latest_loads, ["note", "load_id"], "left").filter(
        "is_latest or note is null"
    )
    return deduplicate_rows(current_rows.drop("is_latest"))


def prepare_note_upserts(
    extracted: DataFrame, objects: DataFrame, target: DataFrame
) -> DataFrame:
    """Return the rows of each note's latest upload, with `action`: 'replaced' if in the target, else 'inserted'."""
    latest_uploads = (
        extracted.select("note", "doc_id")
        .distinct()
        .join(objects, "doc_id")
        .groupBy("note")
        .agg(expr("max(struct(uploaded_at, doc_id)).doc_id as doc_id"))
        .join(
            target.selectExpr("note", "'replaced' as action").distinct(), "note", "left"
        )
        .fillna("inserted", ["action"])
    )
    return join_aggregate(extracted, latest_uploads, ["note", "doc_id"])


def _fingerprint_loads(trades: DataFrame) -> DataFrame:
    """Return (nr_nota, load_id, loaded_at, n_rows, digest), where `digest` hashes the load's trades in row order."""
    trade_json = to_json(struct("cv", "mercadoria", "vcto", "qtde", "preco")).alias(
        "trade"
    )
    rows = stage(
        cast_cells(deduplicate_rows(trades.filter(has_text("nr_nota")))).select(
            "nr_nota", *ROW_KEYS, "insertion_date", trade_json
        )
    )
    return (
        with_running_aggregates(
            rows,
            ["nr_nota", "load_id"],
            ["row_no"],
            row_block("row_no"),
            position=(F.sum, lit(1)),
        )
        .groupBy("nr_nota", "load_id")
        .agg(
            F.max("insertion_date").alias("loaded_at"),
            count("*").alias("n_rows"),
            sequence_digest(zeroifnull("position"), "trade").alias("digest"),
        )
    )


def note_versions(trades: DataFrame) -> DataFrame:
    """Return one row per note version (SCD type 2); a load starts one if its trades differ from the previous load."""
    order = ["loaded_at", "load_id"]
    block = struct("loaded_at", row_block("load_id"))
    loads = stage(_fingerprint_loads(trades))
    loads = with_running_aggregates(
        loads, ["nr_nota"], order, block, before=last_non_null(col("digest"), *order)
    )
    loads = stage(
        loads.selectExpr(
            "nr_nota", *order, "n_rows", "int(not digest <=> before.value) as starts"
        )
    )
    # A load that starts a version also closes the previous one, so it is included in both groups.
    return (
        with_running_aggregates(
            loads, ["nr_nota"], order, block, started=(F.sum, col("starts"))
        )
        .withColumn("number", expr("int(coalesce(started, 0) + starts)"))
        .withColumn(
            "version", expr("explode(sequence(greatest(number - starts, 1), number))")
        )
        .groupBy("nr_nota", "version")
        .agg(
            expr(
                "max(load_id) filter (where starts = 1 and number = version) as load_id"
            ),
            expr("min(loaded_at) as valid_from"),
            expr("max(loaded_at) filter (where number > version) as valid_to"),
            expr("max(n_rows) filter (where number = version) as n_rows"),
            expr("count_if(number = version) as n_loads"),
        )
    )
