"""Mix sources according to target weights, with exact word budgets.

Each source's documents are ordered by a hash of their ids. The mix includes as many full epochs as fit in
the source's budget, then adds documents in hash order until the budget is exhausted. The plan is therefore
a single cutoff per source, and applying it does not shuffle the text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    expr,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from docgrid.functions.evaluation import evaluate_once
from docgrid.llm.columns import pack_rows, unpack_rows
from docgrid.llm.prefix_sums import with_prefix_sums
from docgrid.operators.joins import broadcast_if_small
from docgrid.storage import stage

WEIGHT_CYCLE = (3, 1, 2)


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings. The target size is `scale` times the corpus size, with each source capped at `max_epochs`."""

    scale: float = 1.5
    max_epochs: int = 2
    seed: int = 0


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(r"\S+")).cast("long")


def _first_words(text: Column, n_words: Column) -> Column:
    return array_join(
        F.slice(split(text, r"(?<=\S)(?=\s)"), 1, n_words.cast("int")), ""
    )


def _source_join_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return struct("source")


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE
) -> DataFrame:
    """Return (source, weight), assigning weights from `cycle` round-robin to sources in code point order, nulls last."""
    sources = docs.select("source", isnull("source").alias("unnamed")).distinct()
    ranked = with_prefix_sums(sources, [], ["unnamed", "source"], rank=lit(1))
    return ranked.select(
        "source", lit(list(cycle))[col("rank") % len(cycle)].alias("weight")
    )


def compute_source_targets(
    sources: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Add a weighted `target` word count to rows (source_size, weight), redistributing any excess over the epoch cap.

    Uses water-filling: each target is min(cap, level * weight). With sources sorted by the level at which they reach
    their caps, each candidate prefix of capped sources gives a lower bound on the level. The largest bound is the level.
    """
    sources = stage(sources.withColumn("most", col("source_size") * config.max_epochs))
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    active_sources = sources.filter("weight > 0").withColumn(
        "full_at", col("most") / col("weight")
    )
    prefix_sums = with_prefix_sums(
        active_sources,
        [],
        ["full_at"],
        words_before=col("most"),
        weight_before=col("weight"),
    )
    remaining_words = lit(config.scale * (total_words or 0)) - col("words_before")
    level = prefix_sums.agg(
        F.max(try_divide(remaining_words, lit(total_weight) - col("weight_before")))
    ).first()[0]
    return sources.withColumn(
        "target", least(col("most"), col("weight") * (level or 0.0))
    ).drop("most")


def _compute_cutoffs(
    keyed_docs: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's full `epochs` and its cutoff key `cut_draw`, which contributes `cut_words` of `cut_size` words."""
    key_sizes = stage(
        keyed_docs.groupBy("origin", "draw").agg(F.sum("size").alias("size"))
    )
    weights = weights.groupBy(_source_join_key().alias("origin")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = (
        key_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "origin", "left")
    )
    budgets = compute_source_targets(
        sources.withColumn("weight", greatest("weight", lit(0.0))), config
    ).selectExpr(
        "*",
        "bigint(round(target)) div greatest(source_size, 1) AS epochs",
        "bigint(round(target)) % greatest(source_size, 1) AS remainder",
    )
    cutoffs = (
        with_prefix_sums(key_sizes, ["origin"], ["draw"], earlier=col("size"))
        .join(broadcast_if_small(budgets), "origin")
        .filter("earlier < remainder AND remainder <= earlier + size")
        .selectExpr(
            "origin",
            "draw AS cut_draw",
            "size AS cut_size",
            "remainder - earlier AS cut_words",
        )
    )
    return stage(budgets.join(cutoffs, "origin", "left"))


def allocate_word_budget(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Add `source_size`, `target` and `taken` (the allocated word count) to rows (doc_id, source, size).

    `weights` has columns (source, weight); sources without a positive weight are allocated nothing. A null
    source forms its own group, and a null size counts as 0. `taken` sums to each source's rounded target, with
    one exception: rows with a duplicate or null doc_id are sampled together, and if the cutoff falls on them,
    they split the remaining words proportionally, rounded down. Other columns pass through.
    """
    sample_key = xxhash64(lit(config.seed), "doc_id")
    keyed_docs = pack_rows(
        doc_sizes,
        origin=_source_join_key(),
        draw=sample_key,
        size=coalesce("size", lit(0)).cast("long"),
    )
    allocated_words = expr(
        "epochs * size + CASE WHEN draw < cut_draw THEN size WHEN draw = cut_draw THEN size * cut_words div cut_size "
        "ELSE 0 END"
    )
    docs_with_cutoffs = keyed_docs.join(
        broadcast_if_small(_compute_cutoffs(keyed_docs, weights, config)), "origin"
    )
    return unpack_rows(
        docs_with_cutoffs.withColumn("taken", allocated_words),
        "source_size",
        "target",
        "taken",
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each row of `docs` (doc_id, source, text) once per zero-based `epoch` in which it is sampled.

    If the budget runs out mid-document, `is_cut` is true and the text is truncated after the last allocated word.
    Texts without words are dropped. Other columns pass through; see `allocate_word_budget` for details.
    """
    doc_sizes = pack_rows(
        docs,
        doc_id=col("doc_id"),
        source=col("source"),
        size=evaluate_once(word_count(col("text"))),
    )
    text = col("row.text")
    mixed_docs = (
        allocate_word_budget(doc_sizes, weights, config)
        .filter("taken > 0")
        .withColumn(
            "epoch",
            expr("explode(sequence(0, int((taken - 1) div greatest(size, 1))))"),
        )
        .withColumn("is_cut", expr("(epoch + 1) * size > taken"))
        .withColumn(
            "text",
            when(
                col("is_cut"), _first_words(text, expr("taken - epoch * size"))
            ).otherwise(text),
        )
    )
    return unpack_rows(mixed_docs, "text", "epoch", "is_cut")
