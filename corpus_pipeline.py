"""Pipeline from raw documents to training sequences: quality and language filters, deduplication, mixing, packing.

Every stage takes (spark, docs, sf_dir) and uses `docs` as its only input data. All but the last preserve the input
columns. Empty input yields empty output; the filtering and mixing stages drop null texts and texts without words.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, isnotnull, length, when

from docgrid.llm import language_id, mixing, packing, quality, simhash
from docgrid.llm.batches import limit_arrow_batch_size
from docgrid.llm.columns import pack_rows, unpack_rows
from docgrid.llm.queries import default_tokenizer_file
from docgrid.llm.tables import read_table
from docgrid.session import build_session
from docgrid.sinks.table import live_revisions
from docgrid.sinks.warehouse import Warehouse
from docgrid.storage import temporary_scratch

# Low enough to keep a document that is half in one language and half in another.
MIN_LANGUAGE_SCORE = 0.4


def _select_working_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Select the columns an operator needs, preserving the original row in the `row` struct."""
    return pack_rows(docs, **{name: col(name) for name in names})


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, and all documents from sources where most fail."""
    limit_arrow_batch_size(spark)
    return unpack_rows(
        quality.drop_rejected(
            quality.compute_quality_metrics(
                _select_working_columns(docs, "source", "text")
            )
        )
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the `lang` labels and drop documents with a low language score.

    If there are no labels, only documents without any letters are dropped.
    """
    limit_arrow_batch_size(spark)
    identifier = language_id.train_language_identifier(docs)
    scored_df = language_id.identify_languages(
        _select_working_columns(docs, "text"), identifier
    )
    should_keep = (
        isnotnull("lang_shares")
        if identifier.network is None
        else col("score") >= MIN_LANGUAGE_SCORE
    )
    return unpack_rows(scored_df.filter(should_keep))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the document with the smallest id in each near-duplicate cluster."""
    limit_arrow_batch_size(spark)
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target word share, truncating at most one document per source.

    Repeated documents keep their original id.
    """
    mixed_df = mixing.mix_documents(
        _select_working_columns(docs, "doc_id", "source", "text"),
        mixing.assign_cyclic_weights(docs),
    )
    truncated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        truncated_row = truncated_row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return unpack_rows(
        mixed_df.withColumn(
            "row", when(col("is_cut"), truncated_row).otherwise(col("row"))
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences, returning one row per chunk with token ids and their checksum."""
    limit_arrow_batch_size(spark)
    return packing.pack_documents(docs, default_tokenizer_file()).withColumn(
        "ids_crc32", crc32("token_ids")
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("mix_sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each result as Parquet under `output`.

    An interrupted run resumes after its last completed stage, so use a different `output` for different input.
    `output` defaults to a new shared scratch directory. Intermediate tables are deleted after each stage.
    """
    warehouse = Warehouse(spark, output)
    docs = read_table(spark, sf_dir, "documents")
    is_finished = True
    for name, stage_fn in STAGES:
        is_finished = is_finished and any(
            live_revisions(spark, f"{warehouse.root}/{name}")
        )
        with temporary_scratch(spark):
            docs = (
                warehouse.read(name)
                if is_finished
                else warehouse.publish(name, stage_fn(spark, docs, sf_dir))
            )
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, store the padded `sequences` for a trainer, and print each table's size."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("input", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="a folder on shared storage, which gets one table per stage"
    )
    options = parser.parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session()
    warehouse = Warehouse(spark, options.output)
    warehouse.publish(
        "sequences",
        packing.build_padded_sequences(run(spark, options.input, options.output)),
    )
    for name in [*dict(STAGES), "sequences"]:
        print(f"{name}: {warehouse.read(name).count()} rows")


if __name__ == "__main__":
    main()
