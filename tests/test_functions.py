"""Test column expressions against Python's built-in string handling."""

import re
import unicodedata
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
from pyspark.sql.functions import col

from docgrid.functions.names import clean_name
from docgrid.functions.notation import (
    format_amount,
    read_amount,
    read_date,
    read_quantity,
)
from docgrid.functions.text import has_text, tokens, trimmed
from docgrid.functions.times import floor_to_minutes

CHARACTERS = [chr(code) for code in range(0x30000) if not 0xD800 <= code <= 0xDFFF]


def assert_function_outputs(spark, column_fn, expected: dict) -> None:
    input_df = spark.createDataFrame(
        pa.table({"text": pa.array(list(expected), pa.string())})
    ).repartition(4)
    actual = dict(input_df.select("text", column_fn(col("text"))).collect())
    assert {
        text: value for text, value in actual.items() if value != expected[text]
    } == {}


def test_whitespace_handling_matches_python(spark):
    sample = CHARACTERS[:0x3100] + ["\ufeff", "😀"]
    assert_function_outputs(spark, tokens, {f"a{c}b": f"a{c}b".split() for c in sample})
    assert_function_outputs(
        spark, trimmed, {f"{c}a{c}": f"{c}a{c}".strip() for c in sample}
    )
    assert_function_outputs(
        spark, has_text, {c: not c.isspace() for c in sample} | {"": False, None: False}
    )


def test_clean_name_follows_nfkd_for_every_character(spark):
    def reference_clean_name(name: str) -> str:
        return re.sub(
            "[^A-Za-z0-9_]", "", unicodedata.normalize("NFKD", name).replace(" ", "_")
        ).lower()

    names = CHARACTERS[:256] + [
        "".join(CHARACTERS[i : i + 50]) for i in range(0, len(CHARACTERS), 50)
    ]
    assert_function_outputs(
        spark, clean_name, {name: reference_clean_name(name) for name in names}
    )
    assert_function_outputs(
        spark,
        clean_name,
        {
            "Preço / Ajuste": "preco__ajuste",
            "Nº Lotes": "no_lotes",
            "%": "",
            None: None,
        },
    )


def test_amounts_parse_exactly_or_return_null(spark):
    invalid_cases = dict.fromkeys(
        ["", None, "1,234", ",5", "1,", "+1", "1e3", "1 000", "٣", "9" * 14]
    )
    assert_function_outputs(
        spark,
        read_amount,
        invalid_cases | {"1.234,5": Decimal("1234.50"), "\xa0-7\n": Decimal(-7)},
    )
    assert_function_outputs(
        spark,
        lambda text: format_amount(read_amount(text)),
        {"-1.234,5": "-1234,50", "-0": "0,00"},
    )
    assert_function_outputs(
        spark, read_quantity, {"1.350": 1350, "-2": -2, "1,0": None, "1234567890": None}
    )


def test_parses_only_valid_complete_dates(spark):
    invalid_cases = dict.fromkeys(
        ["29/02/2023", "1/2/2024", "01/022024", "31121899", "01012101", "00012024", ""]
    )
    assert_function_outputs(
        spark,
        read_date,
        invalid_cases
        | {"29/02/2024": date(2024, 2, 29), " 31122100": date(2100, 12, 31)},
    )


def test_floor_to_minutes_ignores_session_time_zone_dst_gap(spark):
    expected = {"2024-03-10 02:39:59.9": datetime(2024, 3, 10, 2, 30)}
    assert_function_outputs(
        spark, lambda text: floor_to_minutes(text.cast("timestamp_ntz"), 10), expected
    )
