"""Toxic passage detection using maximal-scoring segments.

Each word is scored by its log-odds in toxic versus clean text, under Dirichlet priors (Monroe et al., 2008).
One linear scan finds all maximal-scoring segments (Ruzzo and Tompa, 1999). Segment scores in clean text have
an exponential tail (Karlin and Altschul, 1990), which gives a segment's significance for a text of that
length. This detects short insults in long texts without flagging a text just because it is long.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log, log1p
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    exp,
    explode,
    expm1,
    expr,
    greatest,
    left,
    lit,
    pmod,
    shiftrightunsigned,
    size,
    transform,
    when,
    xxhash64,
)

from docgrid.llm.batches import (
    Words,
    map_texts,
    split_on_non_alphanumeric,
    plain_words,
    start_offsets,
    text_slices,
)
from docgrid.llm.columns import pack_rows, unpack_rows, stage_with_keys
from docgrid.llm.simhash import shingle_hashes
from docgrid.llm.vocabulary import COUNT_BATCH_BYTES
from docgrid.operators.joins import broadcast_if_small
from docgrid.session import run_concurrently
from docgrid.storage import stage

MAX_EXAMPLES = 200_000
MAX_TERMS = 100_000
SIGNIFICANCE = 0.01

# Words are also counted by prefix (stem), so rare forms share statistics with related words.
_STEM_CHARS = 5
_MAX_TERM_CHARS = 64
_PRIOR_COUNT = 2.0
# A term gets its own score only if its log-odds are high enough and its likelihood-ratio statistic is significant.
_MIN_LOG_ODDS = 2.0
_MIN_STATISTIC = 25.0
_CALIBRATION_ONE_IN = 4

_SEGMENTS_TYPE = pa.list_(
    pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
)


class _CandidateSegment(NamedTuple):
    first: int
    last: int
    low: float
    high: float
    lower: int


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return (first index, last index, sum) for every maximal-scoring segment, in order and in linear time.

    Each candidate stores the prefix sums before (`low`) and after (`high`) it, and points to the nearest earlier
    candidate with a smaller `low`. If the new candidate has the greater `high`, the two are merged along with
    all candidates between them.
    """
    prefix_sums = np.append(0, np.cumsum(scores))
    positive_idx = np.flatnonzero(scores > 0)
    candidates: list[_CandidateSegment] = []
    for last, low, high in zip(
        positive_idx.tolist(),
        prefix_sums[positive_idx].tolist(),
        prefix_sums[positive_idx + 1].tolist(),
    ):
        first, previous_idx = last, len(candidates) - 1
        while previous_idx >= 0:
            previous = candidates[previous_idx]
            if previous.low < low:
                if previous.high >= high:
                    break
                first, low = previous.first, previous.low
                del candidates[previous_idx:]
            previous_idx = previous.lower
        candidates.append(_CandidateSegment(first, last, low, high, previous_idx))
    return [
        (segment.first, segment.last, segment.high - segment.low)
        for segment in candidates
    ]


@dataclass(frozen=True)
class Lexicon:
    """Log-odds of toxic `terms` (words, or stems ending in `*`), with a pooled `background` for all other words."""

    terms: pa.Array
    log_odds: np.ndarray
    background: float

    def scan(self, text: Column) -> Column:
        """Return the text's word count and its maximal-scoring segments as code point ranges."""
        return_type = "n_words bigint, segments array<struct<start: bigint, end: bigint, score: double>>"
        return map_texts(self._scan, return_type, text)

    def _word_scores(self, words: pa.Array) -> np.ndarray:
        encoded = words.cast(pa.string()).dictionary_encode()
        scores = np.append(self.log_odds, self.background)
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(encoded.dictionary, 0, _STEM_CHARS), "*", ""
        )
        term_indices = (
            pc.index_in(forms, self.terms).fill_null(len(self.terms))
            for forms in (encoded.dictionary, stems)
        )
        return np.maximum(*(scores[indices.to_numpy()] for indices in term_indices))[
            encoded.indices.to_numpy()
        ]

    def _scan(self, texts: pa.Array) -> pa.Array:
        tokens = split_on_non_alphanumeric(texts)
        words = Words.of(tokens)
        lengths = pc.utf8_length(tokens.flatten()).to_numpy()
        char_offsets = start_offsets(lengths + 1)
        starts = (
            char_offsets[lengths > 0]
            - char_offsets[tokens.offsets.to_numpy()[:-1]][words.owners]
        )
        ends = starts + lengths[lengths > 0]
        scores = self._word_scores(words.values)
        counts = words.per_text()
        word_offsets = start_offsets(counts)
        segments = [[] for _ in range(len(texts))]
        for text_idx in np.unique(words.owners[scores > 0]):
            span = slice(
                word_offsets[text_idx], word_offsets[text_idx] + counts[text_idx]
            )
            segments[text_idx] = [
                (starts[span][i], ends[span][j], score)
                for i, j, score in maximal_segments(scores[span])
            ]
        return pa.StructArray.from_arrays(
            [pa.array(counts), pa.array(segments, _SEGMENTS_TYPE)],
            ["n_words", "segments"],
        )


@dataclass(frozen=True)
class ExponentialTail:
    """Null model for clean text: `rate` segments per word, with P(score > minimum + x) = exp(-decay * x)."""

    rate: float
    decay: float

    def passages(self, scan_result: Column) -> Column:
        """Add `surprise` to each segment: -ln P(clean text of this length has a segment scoring at least as high)."""

        def with_surprise(segment: Column) -> Column:
            log_expected = F.log(scan_result["n_words"] * self.rate) - self.decay * (
                segment["score"] - _MIN_LOG_ODDS
            )
            gumbel_log_p = F.log(-expm1(-exp(log_expected)))
            return segment.withField(
                "surprise",
                -when(log_expected > -30, gumbel_log_p).otherwise(log_expected),
            )

        return transform(scan_result["segments"], with_surprise)


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    tail: ExponentialTail
    intercept: float
    slope: float


def _filter_significant_passages(passages: Column) -> Column:
    return F.filter(passages, lambda passage: passage["surprise"] >= -log(SIGNIFICANCE))


def _evidence_score(passages: Column) -> Column:
    """Return log1p of the significant passages' total surprise, or of the maximum surprise if none is significant."""
    total = aggregate(
        _filter_significant_passages(passages)["surprise"],
        lit(0.0),
        lambda acc, surprise: acc + surprise,
    )
    return F.log1p(greatest(total, array_max(passages["surprise"])))


def _min_shingle_hashes(texts: pa.Array) -> pa.Array:
    hashes, text_indices = shingle_hashes(texts)
    min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(min_hashes, text_indices, hashes.view(np.int64))
    return pa.array(min_hashes)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return a bounded sample of (text, toxic, calibrates), with one text per near-duplicate group and label.

    Near-duplicates are grouped by minimum shingle hash. Without deduplication, every rare word in a frequently
    copied insult would be learned as toxic.
    """
    labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample_key = shiftrightunsigned(xxhash64("doc_id"), 11) / 2**53
    sampled = (
        labels.filter(sample_key * labels.count() < 2 * max_examples)
        .orderBy(sample_key, "doc_id")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", "text").join(
        broadcast_if_small(stage(sampled)), "doc_id"
    )
    texts = stage_with_keys(
        texts.withColumn(
            "family", map_texts(_min_shingle_hashes, "bigint", col("text"))
        )
    )
    representatives = texts.groupBy("family", "toxic").agg(
        expr("min_by(row_key, (doc_id, row_key)) AS row_key")
    )
    is_calibration = pmod("family", lit(_CALIBRATION_ONE_IN)) == 0
    examples = texts.join(
        broadcast_if_small(stage(representatives.select("row_key"))), "row_key"
    )
    return examples.select("text", "toxic", is_calibration.alias("calibrates"))


def _count_texts_per_word(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words = plain_words(texts)
    encoded = words.values.dictionary_encode()
    word_text_pairs = pc.unique(
        encoded.indices.to_numpy().astype(np.int64) * len(texts) + words.owners
    )
    return encoded.dictionary, np.bincount(word_text_pairs.to_numpy() // len(texts))


def _document_frequencies(examples: DataFrame) -> DataFrame:
    """Return (word, calibrates, toxic, clean): each word's document frequency by split and class."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for kind in batch["kind"].unique():
                slices = text_slices(
                    batch["text"].filter(pc.equal(batch["kind"], kind)),
                    COUNT_BATCH_BYTES,
                )
                for words, counts in map(_count_texts_per_word, slices):
                    yield pa.record_batch(
                        {
                            "word": words,
                            "kind": pa.repeat(kind, len(words)),
                            "n": counts,
                        }
                    )

    return (
        examples.selectExpr("text", "2 * int(calibrates) + int(toxic) AS kind")
        .mapInArrow(count_partition, "word string, kind int, n bigint")
        .groupBy("word", expr("kind >= 2 AS calibrates"))
        .agg(
            expr("sum(n * (kind % 2)) AS toxic"),
            expr("sum(n * (1 - kind % 2)) AS clean"),
        )
    )


def _fit_lexicon(frequencies: DataFrame, max_terms: int) -> Lexicon:
    """Fit term log-odds from document frequencies.

    Each class has a symmetric Dirichlet prior weighted by its share of all counts, which shrinks the
    log-odds of rare words towards zero.
    """
    toxic = col("toxic")
    clean = col("clean")
    stem = concat(left("word", lit(_STEM_CHARS)), lit("*"))
    totals = [coalesce(F.sum(name), lit(0)).alias(name) for name in ("toxic", "clean")]
    n_toxic, n_clean = (total + 1 for total in frequencies.agg(*totals).first())
    toxic_share = n_toxic / (n_toxic + n_clean)

    def divergence(count: Column, expected_share: float) -> Column:
        return count * F.log(
            greatest(count, lit(1)) / ((toxic + clean) * expected_share)
        )

    terms = stage(
        frequencies.withColumn("term", explode(array("word", stem)))
        .groupBy("term")
        .agg(*totals)
        .withColumn(
            "log_odds",
            F.log(toxic / toxic_share + _PRIOR_COUNT)
            - F.log(clean / (1 - toxic_share) + _PRIOR_COUNT),
        )
        .withColumn(
            "statistic",
            2 * (divergence(toxic, toxic_share) + divergence(clean, 1 - toxic_share)),
        )
        .filter(
            f"log_odds >= {_MIN_LOG_ODDS} AND statistic >= {_MIN_STATISTIC} AND length(term) <= {_MAX_TERM_CHARS}"
        )
        .orderBy(desc("statistic"), "term")
        .limit(max_terms)
    )
    lookup = broadcast(terms.select("term"))
    term = col("term")
    unmatched = frequencies.join(lookup, col("word") == term, "left_anti").join(
        lookup, stem == term, "left_anti"
    )
    unmatched_toxic, unmatched_clean = (
        total + 1 for total in unmatched.agg(*totals).first()
    )
    table = terms.toArrow()
    background = log(unmatched_toxic / n_toxic) - log(unmatched_clean / n_clean)
    return Lexicon(
        table["term"].combine_chunks().cast(pa.string()),
        table["log_odds"].to_numpy(),
        background,
    )


def _fit_tail(scanned: DataFrame) -> ExponentialTail:
    """Fit an exponential tail to the segment scores of clean texts by maximum likelihood.

    A pseudocount of one segment in 10,000 words, with the theoretical decay of 1 for log-odds, keeps the fit defined.
    """
    excess = aggregate(
        "scan.segments.score", lit(0.0), lambda acc, score: acc + score - _MIN_LOG_ODDS
    )
    sums = scanned.filter("NOT toxic").agg(
        F.sum("scan.n_words"), F.sum(size("scan.segments")), F.sum(excess)
    )
    n_words, n_segments, total_excess = (value or 0 for value in sums.first())
    return ExponentialTail(
        rate=(n_segments + 1) / (n_words + 10_000),
        decay=(n_segments + 1) / (total_excess + 1),
    )


def _fit_logistic_calibration(evidence: np.ndarray, labels: np.ndarray) -> list[float]:
    """Fit a logistic intercept and slope, regularized towards a curve that gives 0.5 at the significance threshold."""
    features = np.column_stack([np.ones(len(evidence)), evidence])
    prior = 4 * np.array([-log1p(-log(SIGNIFICANCE)), 1])
    weights = prior.copy()
    for _ in range(50):
        probabilities = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = (
            features.T * (probabilities * (1 - probabilities)) @ features
            + np.eye(2) / 4
        )
        step = np.linalg.solve(
            hessian, features.T @ (labels - probabilities) + (prior - weights) / 4
        )
        weights += step / max(1, np.abs(step).max())
    return weights.tolist()


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Train on `docs` (doc_id, text) and at most `max_examples` of the `labels` (doc_id, toxic), sampled by hash.

    The lexicon has at most `max_terms` terms. The tail and calibration curve are fitted on a held-out quarter of
    the examples, scanned with a lexicon trained on the rest. Null labels are ignored, and conflicting labels
    resolve to toxic. Unless both classes have examples, no terms are selected and every text gets the same score.
    """
    examples = _sample_training_examples(docs, labels, max_examples)
    frequencies = stage(_document_frequencies(examples))
    lexicon, train_split_lexicon = run_concurrently(
        docs.sparkSession,
        lambda: _fit_lexicon(frequencies, max_terms),
        lambda: _fit_lexicon(frequencies.filter("NOT calibrates"), max_terms),
    )
    scanned = stage(
        examples.filter("calibrates").select(
            "toxic", train_split_lexicon.scan(col("text")).alias("scan")
        )
    )
    tail = _fit_tail(scanned)
    points = scanned.select(
        _evidence_score(tail.passages(col("scan"))).alias("evidence"),
        col("toxic").cast("double"),
    )
    points = points.orderBy("evidence", "toxic").limit(max_examples).toArrow()
    return ToxicityModel(
        lexicon,
        tail,
        *_fit_logistic_calibration(
            points["evidence"].to_numpy(), points["toxic"].to_numpy()
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the whole `text` is toxic, and its significant `passages`.

    A passage has `start` and `end` (zero-based code point offsets, end exclusive), `score` and `surprise`. Null
    and empty texts have no passages and get the baseline score for clean text. Rows are scored independently,
    without a shuffle. Other columns pass through unless an output column has the same name.
    """
    scored = pack_rows(docs, scan=model.lexicon.scan(col("text"))).withColumn(
        "rated", model.tail.passages(col("scan"))
    )
    score = 1 / (
        1 + exp(-model.intercept - model.slope * _evidence_score(col("rated")))
    )
    return unpack_rows(
        scored.withColumns(
            {"score": score, "passages": _filter_significant_passages(col("rated"))}
        ),
        "score",
        "passages",
    )
