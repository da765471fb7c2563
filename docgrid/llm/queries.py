"""Jobs that each apply one operator to a full corpus table and return row-level results."""

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrays_overlap, col, crc32, format_string, lit

from docgrid.llm import (
    language_id,
    language_model,
    mixing,
    packing,
    quality,
    simhash,
    toxicity,
    urls,
)
from docgrid.llm.tables import read_table
from docgrid.storage import stage

TOKENIZER_NAME = "byte_bpe_50k.json"

# Static URL rules as (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def default_tokenizer_file() -> str:
    """Return the byte-level tokenizer's path, in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether a document is held out from training for evaluation."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page URL as allowed or blocked by `URL_RULES`, falling back to a model over its tokens.

    URLs are segmented using unigram counts from the pages' text. The model is trained on URLs labeled by keyword match.
    """
    pages = read_table(spark, data_dir, "pages")
    unigrams = urls.unigram_counts(
        pages.select(urls.extract_visible_text(col("html")).alias("text"))
    )
    tokenized = stage(urls.tokenize_urls(pages.select("page_id", "url"), unigrams))
    rules = spark.createDataFrame(
        pa.table(list(zip(*URL_RULES)), names=["verdict", "host", "path"])
    )
    classified = urls.classify_urls(
        tokenized, rules, urls.train_url_model(tokenized, urls.has_keyword())
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability", "tokens"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint, in hex, and the smallest doc_id in its near-duplicate component."""
    components = simhash.simhash_components(read_table(spark, data_dir, "documents"))
    return components.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to the data mix, with source weights cycling through 3, 1, 2."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = stage(
        docs.select("doc_id", "source", mixing.word_count(col("text")).alias("size"))
    )
    allocations = mixing.allocate_word_budget(
        doc_sizes, mixing.assign_cyclic_weights(doc_sizes)
    )
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a hidden Markov model trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(7, 2)
    model = language_model.train_language_model(docs.filter(~held_out))
    scores = language_model.score_documents(docs, model)
    scores = scores.withColumns(
        {"held_out": held_out, "train_tokens": lit(model.n_tokens).cast("long")}
    )
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and mark documents as `kept` if they pass all rules and their source is not blocked."""
    metrics = quality.compute_quality_metrics(read_table(spark, data_dir, "documents"))
    flagged = quality.apply_quality_rules(
        stage(metrics.select("doc_id", "source", *quality.METRICS))
    )
    base_failed = arrays_overlap(
        "failed_rules", lit(["too_short", "repeated_words"])
    ).alias("base_failed")
    return flagged.select(
        "doc_id",
        *quality.METRICS,
        base_failed,
        "kept",
        "failed_rules",
        "host_rate",
        "host_blocked"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences and return each chunk with a checksum of its token ids."""
    docs = read_table(spark, data_dir, "documents")
    checksum = crc32("token_ids").alias("ids_crc32")
    chunks = packing.pack_documents(docs, tokenizer_file or default_tokenizer_file())
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and locate its toxic passages, training on four of five label folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(5, 0)
    model = toxicity.train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = toxicity.score_toxicity(docs, model)
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "passages"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model trained on four of five folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(5, 0)
    predictions = language_id.identify_languages(
        docs, language_id.train_language_identifier(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
