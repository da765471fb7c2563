"""Small synthetic test corpora and pure-Python reference implementations of the operators."""

import re
import string
from collections.abc import Callable, Sequence
from itertools import combinations
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docgrid.llm.tables import SCHEMAS

# Intermediate and output column names used by the operators, plus one name that needs quoting.
CLASHING_NAMES = (
    *(
        "row",
        "row_key",
        "node",
        "component",
        "identity",
        "bucket",
        "signatures",
        "origin",
        "draw",
        "size",
        "weight",
    ),
    *(
        "host",
        "measures",
        "n_words",
        "shares",
        "scan",
        "score",
        "word",
        "n",
        "shard",
        "start",
        "message",
        "a.b `c`",
    ),
)

_SYLLABLES = {
    "aa": "ka lo mi nu ta ri".split(),
    "bb": "sch ung ver ei pf ö".split(),
    "cc": "да не ро ски ва".split(),
}
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(rng: Random, n_words: int, language: str = "aa") -> str:
    """Generate random text in a synthetic language, with an occasional "the"."""

    def make_word() -> str:
        return (
            "the"
            if rng.random() < 0.15
            else "".join(rng.choices(_SYLLABLES[language], k=rng.randint(1, 4)))
        )

    return " ".join(make_word() for _ in range(n_words))


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    tokens = text.split()
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = prose(rng, 1)
    return " ".join(tokens)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "two words",
    "É é \u00a0 a\u2003b \x1c 😀\0x İ ß",
    "a b c a b c a b c\na b c a b c a b c\n\n \n \n#*$ %&|<>",
    "12 34 ... !!!",
    "x" * 30_000,
    prose(Random(0), 12_000),
]


def create_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text, lang, source, ...) tuples. Omitted fields are null."""
    return create_df(spark, rows, SCHEMAS["documents"])


def make_edge_case_rows(first_id: int = 10_000) -> list[tuple]:
    """Return (doc_id, text) rows with edge-case texts, a duplicate row, a duplicate id, and null and extreme ids."""
    duplicate = (first_id - 1, "the very same row")
    id_cases = [
        duplicate,
        duplicate,
        (duplicate[0], "its namesake"),
        (None, "no id"),
        (None, "one"),
        (-(2**63), "least"),
    ]
    return [*enumerate(EDGE_CASE_TEXTS, first_id), *id_cases]


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*",
        *(
            lit("mine").alias(name)
            for name in CLASHING_NAMES
            if name not in rows.columns
        ),
    )


def words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER) if lower else text or ""
    )


def expected_component_ids(
    ids: Sequence[int | None], values: Sequence, has_edge: Callable[..., bool]
) -> list[int | None]:
    """Return the minimum id in each row's connected component, using brute-force pairwise comparison."""
    components = [{index} for index in range(len(ids))]
    for a, b in combinations(range(len(ids)), 2):
        if components[a] is not components[b] and has_edge(values[a], values[b]):
            merged = components[a] | components[b]
            for index in merged:
                components[index] = merged
    return [
        min((ids[index] for index in component if ids[index] is not None), default=None)
        for component in components
    ]


def uses_python_workers(rows: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", rows._jdf.queryExecution().executedPlan().toString()
        )
    )
