"""A hidden Markov language model over an unbounded vocabulary.

Texts are tokenized into ASCII-lowercased words followed by an end token. Each state emits a symbol, which emits
a word. The end token and frequent words have dedicated symbols. Other words are bucketed into symbols by word
shape and weighted within the bucket by their add-one counts, with one extra count per shape for unseen words.
This keeps the matrices a fixed size, while the full word counts stay in a table that grows with the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, expr, lit, octet_length

from docgrid.llm.batches import (
    Words,
    from_bytes,
    map_texts,
    split_on_whitespace,
    start_offsets,
    text_slices,
    to_bytes,
)
from docgrid.llm.columns import stage_with_keys
from docgrid.llm.hmm import HiddenMarkovModel
from docgrid.llm.vocabulary import COUNT_BATCH_BYTES, count_words
from docgrid.storage import stage

N_STATES = 16
N_ITERATIONS = 5
MAX_WORD_SYMBOLS = 1 << 14
MAX_BROADCAST_WORDS = 1 << 18

_END_SYMBOL = 0
_N_SHAPES = 2039
_MIN_WORD_SYMBOL_COUNT = 5
_MAX_BROADCAST_WORD_BYTES = 40


def _tokenize(texts: pa.Array) -> Words:
    return split_on_whitespace(pc.ascii_lower(texts))


@dataclass(frozen=True)
class Alphabet:
    """The most frequent words by descending count, sent to every task. The first `n_own` have dedicated symbols."""

    words: pa.Array
    counts: np.ndarray
    n_own: int

    @property
    def n_symbols(self) -> int:
        return 1 + _N_SHAPES + self.n_own

    def ranks(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in `self.words`, or `len(self.words)` if it is not found."""
        return (
            pc.index_in(words, self.words.cast(words.type))
            .fill_null(len(self.words))
            .to_numpy()
        )

    def symbols(self, words: pa.Array, ranks: np.ndarray) -> np.ndarray:
        """Map each word to its dedicated symbol, falling back to the symbol for its shape.

        The shape is a hash of the first two bytes and the last byte, which are good signals of language and punctuation.
        """
        data, sizes = to_bytes(words)
        first, second, last = (
            data[start_offsets(sizes) + offset].astype(np.int32)
            for offset in (0, sizes > 1, sizes - 1)
        )
        shapes = (first << 16 | second << 8 | last) % _N_SHAPES
        return (1 + np.where(ranks < self.n_own, _N_SHAPES + ranks, shapes)).astype(
            np.uint16
        )

    def sequences(
        self, words: Words, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated symbol sequences, each terminated by the end token, and their lengths."""
        lengths = words.per_text()
        return (
            np.insert(
                self.symbols(words.values, ranks), np.cumsum(lengths), _END_SYMBOL
            ),
            lengths + 1,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `word_counts` holds (word, n) for all training words; `masses` sums add-one counts per symbol."""

    word_counts: DataFrame
    n_texts: int
    n_tokens: int
    n_types: int
    alphabet: Alphabet
    masses: np.ndarray
    chain: HiddenMarkovModel


def _build_alphabet(word_counts: DataFrame, limit: int) -> Alphabet:
    """Select at most `limit` frequent words, using a count threshold to avoid sorting the full vocabulary."""
    short_words = word_counts.filter(octet_length("word") <= _MAX_BROADCAST_WORD_BYTES)
    histogram = (
        short_words.groupBy("n").count().orderBy(desc("n")).limit(limit).toArrow()
    )
    thresholds = histogram["n"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) <= limit
    ]
    frequent_words = short_words.filter(
        col("n") >= int(thresholds[-1]) if len(thresholds) else lit(False)
    )
    ranked = frequent_words.toArrow().sort_by(
        [("n", "descending"), ("word", "ascending")]
    )
    counts = ranked["n"].to_numpy()
    return Alphabet(
        ranked["word"].combine_chunks(),
        counts,
        int((counts[:MAX_WORD_SYMBOLS] >= _MIN_WORD_SYMBOL_COUNT).sum()),
    )


def _symbol_counts(
    word_counts: DataFrame, alphabet: Alphabet, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct training token counts for each symbol."""

    def to_symbols(words: pa.Array) -> pa.Array:
        return pa.array(alphabet.symbols(words, alphabet.ranks(words)), pa.int32())

    by_symbol = word_counts.select(
        map_texts(to_symbols, "int", col("word")).alias("symbol"), "n"
    ).groupBy("symbol")
    symbol_ids, *totals = (
        column.to_numpy()
        for column in by_symbol.agg(F.sum("n"), count("*")).toArrow().columns
    )
    counts = np.zeros((2, alphabet.n_symbols), np.int64)
    counts[:, symbol_ids] = totals
    counts[:, _END_SYMBOL] = n_texts, n_texts > 0
    return counts[0], counts[1]


def _initialize_hmm(
    token_counts: np.ndarray, n_states: int, seed: int
) -> HiddenMarkovModel:
    """Initialize with randomly perturbed unigram emissions and strong self-transitions, so states learn topics quickly."""
    emissions = (token_counts[:, None] + 1) * (
        np.random.default_rng(seed).gamma(0.5, size=(len(token_counts), n_states))
        + 0.01
    )
    return HiddenMarkovModel.from_counts(
        np.vstack([np.ones(n_states), 1 + 4 * n_states * np.eye(n_states), emissions])
    )


def expected_counts(sequences: DataFrame, hmm: HiddenMarkovModel) -> np.ndarray:
    """Compute Baum-Welch counts for `symbols` (16-bit, as binary), summing per task and then across tasks by matrix row."""
    state_cols = [f"state_{state}" for state in range(len(hmm.initial))]
    shape = 1 + len(state_cols) + len(hmm.emissions), len(state_cols)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for batch in batches:
            data, sizes = to_bytes(batch["symbols"])
            totals += hmm.expected_counts(data.view(np.uint16), sizes // 2)
        nonzero_rows = np.flatnonzero(totals.any(axis=1))
        yield pa.record_batch(
            {"line": nonzero_rows} | dict(zip(state_cols, totals[nonzero_rows].T))
        )

    partial_counts = sequences.mapInArrow(
        count_partition,
        ", ".join(["line bigint", *(f"{state} double" for state in state_cols)]),
    )
    row_indices, *sums = (
        column.to_numpy()
        for column in partial_counts.groupBy("line").sum(*state_cols).toArrow().columns
    )
    counts = np.zeros(shape)
    counts[row_indices] = np.column_stack(sums)
    return counts


def train_language_model(
    docs: DataFrame,
    n_states: int = N_STATES,
    n_iterations: int = N_ITERATIONS,
    max_shipped_words: int = MAX_BROADCAST_WORDS,
    seed: int = 0,
) -> LanguageModel:
    """Count the words in `text`, then run `n_iterations` of Baum-Welch over the full text of every document.

    Null texts are treated as empty, and rows are not deduplicated. With empty input, all symbols are equally likely.
    Counts for up to `max_shipped_words` words are sent to every task; scoring looks up the rest with a join.
    """
    word_counts = stage(count_words(docs, _tokenize))
    n_texts = docs.count()
    alphabet = _build_alphabet(word_counts, max_shipped_words)
    symbol_alphabet = Alphabet(
        alphabet.words.take(np.arange(alphabet.n_own)),
        alphabet.counts[: alphabet.n_own],
        alphabet.n_own,
    )
    token_counts, type_counts = _symbol_counts(word_counts, symbol_alphabet, n_texts)

    def encode(texts: pa.Array) -> pa.Array:
        words = _tokenize(texts)
        return from_bytes(
            *symbol_alphabet.sequences(words, symbol_alphabet.ranks(words.values))
        )

    sequences = stage(
        docs.select(map_texts(encode, "binary", col("text")).alias("symbols"))
    )
    hmm = _initialize_hmm(token_counts, n_states, seed)
    for _ in range(n_iterations):
        hmm = HiddenMarkovModel.from_counts(
            expected_counts(sequences, hmm) + 1 / n_states
        )
    masses = token_counts + 1
    masses[1 : 1 + _N_SHAPES] += type_counts[1 : 1 + _N_SHAPES]
    return LanguageModel(
        word_counts,
        n_texts,
        int(token_counts.sum()),
        int(type_counts.sum()),
        alphabet,
        masses,
        hmm,
    )


def _score_with_broadcast_counts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute partial scores from the broadcast word counts, returning unmatched words in `other_words`."""
    alphabet = model.alphabet
    hmm = model.chain
    n_end_tokens = model.n_texts
    log_masses = np.log10(model.masses)

    def lookup_counts(texts: pa.Array) -> pa.RecordBatch:
        words = _tokenize(texts)
        ranks = alphabet.ranks(words.values)
        in_alphabet, (symbols, lengths) = ranks < len(
            alphabet.words
        ), alphabet.sequences(words, ranks)
        offsets = np.append(0, np.cumsum(words.per_text(~in_alphabet)))
        return pa.record_batch(
            {
                "symbols": from_bytes(symbols, lengths),
                "n_tokens": lengths,
                "n_known": words.per_text(in_alphabet) + (n_end_tokens > 0),
                "log_counts": words.per_text(
                    np.log10(np.append(alphabet.counts, 0) + 1)[ranks]
                )
                + log10(n_end_tokens + 1),
                "log_masses": np.add.reduceat(
                    log_masses[symbols], start_offsets(lengths)
                ),
                "other_words": pa.ListArray.from_arrays(
                    offsets, words.values.filter(~in_alphabet)
                ),
            }
        )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = pa.concat_batches(
                [
                    lookup_counts(texts)
                    for texts in text_slices(batch["text"], COUNT_BATCH_BYTES)
                ]
            )
            data, sizes = to_bytes(stats["symbols"])
            log_likelihoods = pa.array(
                hmm.log10_likelihoods(data.view(np.uint16), sizes // 2)
            )
            yield stats.set_column(0, "doc_id", batch["doc_id"]).append_column(
                "log_symbols", log_likelihoods
            )

    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens bigint, n_known bigint, "
        "log_counts double, log_masses double, other_words array<string>, log_symbols double"
    )
    return docs.select("doc_id", "text").mapInArrow(score_partition, schema)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return (doc_id, n_tokens, n_known, base_score, score, perplexity) for each row of `docs` (doc_id, text).

    `score` is the model's log10 probability of the full text, and `base_score` is an add-one unigram baseline.
    `n_known` counts the tokens seen in training. A null or empty text consists of only the end token. Rows with
    a duplicate or null doc_id are scored independently; other columns are ignored.
    """
    partial_scores = stage_with_keys(_score_with_broadcast_counts(docs, model))
    other_word_stats = (
        partial_scores.select("row_key", explode("other_words").alias("word"))
        .join(model.word_counts, "word")
        .groupBy("row_key")
        .agg(
            count("*").alias("n_others"),
            F.sum(F.log10(col("n") + 1)).alias("log_others"),
        )
    )
    log_counts = expr("log_counts + coalesce(log_others, 0)")
    scores = partial_scores.join(other_word_stats, "row_key", "left").select(
        "doc_id",
        "n_tokens",
        expr("n_known + coalesce(n_others, 0) AS n_known"),
        (
            log_counts - col("n_tokens") * log10(model.n_tokens + model.n_types + 1)
        ).alias("base_score"),
        (col("log_symbols") + log_counts - col("log_masses")).alias("score"),
    )
    return scores.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))
