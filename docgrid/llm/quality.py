"""Document quality rules and host-level blocking based on document failure rates."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, size, sqrt

from docgrid.llm.batches import Words, map_texts, split_on_whitespace, to_bytes
from docgrid.llm.columns import pack_rows, names_of_true, unpack_rows
from docgrid.operators.joins import broadcast_if_small
from docgrid.storage import stage

METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Characters that indicate formatting or markup rather than prose.
SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the document quality rules, and the maximum failure rate per host (`max_host_rate`)."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    mean_word_length: tuple[float, float] = (2, 15)
    max_dup_lines_per_word: float = 0.1
    max_host_rate: float = 0.5

    def failed_rules(self) -> Column:
        """Return the names of the rules a document fails, based on its `METRICS` columns."""
        n_words, (min_length, max_length) = col("n_words"), self.mean_word_length
        return names_of_true(
            too_short=n_words < self.min_words,
            repeated_words=100 * col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            symbols=col("n_symbols") > self.max_symbols_per_word * n_words,
            word_length=~col("word_chars").between(
                min_length * n_words, max_length * n_words
            ),
            repeated_lines=col("n_dup_lines") > self.max_dup_lines_per_word * n_words,
        )


def _dictionary_encode(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode values as integers in [0, len(values)), with one code per distinct value."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _in_repeated_windows(words: Words) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in the same text."""
    codes = _dictionary_encode(words.values)
    n_windows = max(len(words.values) - WINDOW_WORDS + 1, 0)
    starts = np.flatnonzero(
        words.owners[:n_windows] == words.owners[WINDOW_WORDS - 1 :]
    )
    window_ids = words.owners[starts]
    for offset in range(WINDOW_WORDS):
        window_ids = _dictionary_encode(
            window_ids * len(codes) + codes[starts + offset]
        )
        is_repeated = np.bincount(window_ids)[window_ids] > 1
        starts = starts[is_repeated]
        window_ids = window_ids[is_repeated]
    mask = np.zeros(len(codes), bool)
    mask[starts[:, None] + np.arange(WINDOW_WORDS)] = True
    return mask


def _count_repeated_lines(texts: pa.Array) -> np.ndarray:
    lines = Words.of(pc.split_pattern(texts, "\n"))
    is_repeated = ~pc.ascii_is_space(lines.values).to_numpy(zero_copy_only=False)
    is_repeated[
        np.unique(
            lines.owners * len(is_repeated) + _dictionary_encode(lines.values),
            return_index=True,
        )[1]
    ] = False
    return lines.per_text(is_repeated)


def _count_symbols(texts: pa.Array) -> np.ndarray:
    data, sizes = to_bytes(texts)
    positions = np.flatnonzero(
        np.isin(data, np.frombuffer(SYMBOLS, np.uint8), kind="sort")
    )
    return np.diff(np.searchsorted(positions, np.cumsum(sizes)), prepend=0)


def _compute_metrics(texts: pa.Array) -> pa.Array:
    words = split_on_whitespace(texts)
    counts = (
        words.per_text(),
        words.per_text(pc.utf8_length(words.values).to_numpy()),
        _count_symbols(texts),
        _count_repeated_lines(texts),
        words.per_text(_in_repeated_windows(words)),
    )
    return pa.StructArray.from_arrays([pa.array(count) for count in counts], METRICS)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the `METRICS` columns for the full `text` (all zero if null). Words are split on ASCII whitespace.

    `word_chars` counts the code points in words, `n_dup_lines` the non-blank lines that duplicate an earlier
    line, and `n_repeat_words` the words in trigrams that occur more than once.
    """
    metrics = map_texts(
        _compute_metrics, ", ".join(f"{name} bigint" for name in METRICS), col("text")
    )
    return unpack_rows(
        pack_rows(docs, measures=metrics).select("row", "measures.*"), *METRICS
    )


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to the hosts' true failure rates and return its mean and strength (in documents).

    Uses the method-of-moments estimator for the beta-binomial model (Kleinman, 1973) on rows (n_docs, n_failed).
    Between-host variance beyond sampling noise is attributed to real differences in rate. If there is no
    overdispersion, the prior strength equals the corpus size.
    """
    agg_exprs = (
        "count(*)",
        "sum(n_docs)",
        "sum(n_failed)",
        "sum(pow(n_docs, 2))",
        "sum(pow(n_failed, 2) / n_docs)",
    )
    n_hosts, n_docs, n_failed, size_squares, failure_squares = host_stats.selectExpr(
        *agg_exprs
    ).first()
    if not n_hosts:
        return 0.0, 1.0
    mean = n_failed / n_docs
    denominator = n_docs - size_squares / n_docs - (n_hosts - 1)
    if n_hosts in (1, n_docs) or n_failed in (0, n_docs):
        return mean, float(n_docs)
    correlation = (
        (failure_squares - n_failed * mean) / (mean * (1 - mean)) - (n_hosts - 1)
    ) / denominator
    return mean, max(1 / max(correlation, 1 / (n_docs + 1)) - 1, 1.0)


def flag_blocked_hosts(host_stats: DataFrame, max_rate: float) -> DataFrame:
    """Add `host_rate` (the failure rate shrunk toward the prior) and `host_blocked` to rows (n_docs, n_failed).

    A host is blocked if its rate exceeds `max_rate` and is more than two posterior standard deviations above the
    corpus mean. This avoids blocking a host because of sampling noise or a uniformly low-quality corpus.
    """
    prior_mean, prior_strength = fit_beta_prior(host_stats)
    rate = col("host_rate")
    posterior_strength = col("n_docs") + prior_strength
    posterior_std = sqrt(rate * (1 - rate) / (posterior_strength + 1))
    host_rates = host_stats.withColumn(
        "host_rate",
        (col("n_failed") + prior_mean * prior_strength) / posterior_strength,
    )
    return host_rates.withColumn(
        "host_blocked", (rate > max_rate) & (rate - 2 * posterior_std > prior_mean)
    )


def _evaluate_hosts(docs: DataFrame, max_rate: float) -> DataFrame:
    """Aggregate rows (host, failed_rules) into (host, host_rate, host_blocked)."""
    agg_exprs = F.count("*").alias("n_docs"), count_if(size("failed_rules") > 0).alias(
        "n_failed"
    )
    host_stats = stage(docs.dropna(subset="host").groupBy("host").agg(*agg_exprs))
    return flag_blocked_hosts(host_stats, max_rate).select(
        "host", "host_rate", "host_blocked"
    )


def apply_quality_rules(
    metrics: DataFrame,
    host_col: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add `failed_rules`, `host_rate`, `host_blocked` and `kept` to the output of `compute_quality_metrics`.

    A document is kept if it passes every rule and its host is not blocked. Documents with a null host skip the
    host check. Null and empty texts fail as too short, and duplicate rows are counted separately. Other columns
    pass through unless an output column has the same name. `metrics` is scanned twice.
    """
    docs = pack_rows(
        metrics, host=col(host_col), failed_rules=thresholds.failed_rules()
    )
    has_failures = size("failed_rules") > 0
    host_flags = _evaluate_hosts(docs, thresholds.max_host_rate)
    flagged = docs.join(broadcast_if_small(host_flags), "host", "left").fillna(
        {"host_blocked": False}
    )
    flagged = flagged.withColumn("kept", ~has_failures & ~col("host_blocked"))
    return unpack_rows(flagged, "failed_rules", "host_rate", "host_blocked", "kept")


def drop_rejected(
    metrics: DataFrame,
    host_col: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that `apply_quality_rules` would mark as `kept`, with their original columns.

    Only blocked hosts are joined back, so no text is shuffled as long as they can be broadcast,
    regardless of the total number of hosts.
    """
    docs = pack_rows(
        metrics, host=col(host_col), failed_rules=thresholds.failed_rules()
    )
    blocked_hosts = (
        _evaluate_hosts(docs, thresholds.max_host_rate)
        .filter("host_blocked")
        .select("host")
    )
    return unpack_rows(
        docs.filter(size("failed_rules") == 0).join(
            broadcast_if_small(blocked_hosts), "host", "left_anti"
        )
    )
