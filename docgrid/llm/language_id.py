"""Language identification with a recurrent network that labels every byte (based on Kocmi and Bojar, 2017)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    count_distinct,
    greatest,
    lit,
    map_from_arrays,
    pmod,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
)

from docgrid.llm.batches import map_texts, concat_ranges, start_offsets, to_bytes
from docgrid.llm.columns import pack_rows, unpack_rows
from docgrid.llm.gru import PADDING, ByteNetwork
from docgrid.operators.joins import broadcast_if_small
from docgrid.storage import stage

UNDETERMINED = "und"
MAX_EXAMPLES = 8192
EXCERPT_CHARS = 512
WINDOW_BYTES = 256

_LETTER = r"\p{L}"
_INFERENCE_BATCH_SIZE = 1024
_TRAINING_WINDOW_BYTES = 48
_TRAINING_BATCH_SIZE = 96


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Return a matrix with one column of `length` bytes per start offset, padded past the end of each text."""
    indices = starts + np.arange(length)[:, None]
    return np.where(indices < ends, data.take(indices, mode="clip"), np.uint8(PADDING))


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: tuple[str, ...]
    network: ByteNetwork | None

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Return the mean per-byte language probabilities, with shape (n_texts, n_languages)."""
        data, sizes = to_bytes(pc.utf8_lower(texts))
        totals = np.zeros((len(texts), len(self.languages)))
        for text_indices, probs in self._read(data, sizes):
            np.add.at(totals, text_indices, probs.sum(axis=0).T)
        return np.minimum(totals / np.maximum(sizes, 1)[:, None], 1)

    def spans(self, texts: pa.Array) -> pa.Array:
        """Split each text into same-language spans, labeling each code point by the prediction for its first byte."""
        data, sizes = to_bytes(pc.utf8_lower(texts))
        byte_labels = [
            probs.argmax(axis=1).T[probs.any(axis=1).T]
            for _, probs in self._read(data, sizes)
        ]
        labels = (
            np.concatenate(byte_labels) if byte_labels else np.zeros(len(data), int)
        )[data >> 6 != 0b10]
        lengths = pc.utf8_length(texts).to_numpy()
        positions = concat_ranges(0, lengths)
        run_starts = np.flatnonzero((positions == 0) | (labels != np.roll(labels, 1)))
        ends = positions[run_starts] + np.diff(run_starts, append=len(labels))
        run_languages = pa.array(self.languages).take(labels[run_starts])
        runs = pa.StructArray.from_arrays(
            [pa.array(positions[run_starts]), pa.array(ends), run_languages],
            ["start", "end", "lang"],
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(run_starts, np.append(0, np.cumsum(lengths))), runs
        )

    def _read(
        self, data: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run inference over consecutive windows of each text, yielding (text indices, probabilities) per batch."""
        if self.network is None:
            return
        n_windows = -(-sizes // WINDOW_BYTES)
        text_indices = np.repeat(np.arange(len(sizes)), n_windows)
        starts = (
            start_offsets(sizes)[text_indices]
            + concat_ranges(0, n_windows) * WINDOW_BYTES
        )
        ends = np.cumsum(sizes)[text_indices]
        for batch_start in range(0, len(text_indices), _INFERENCE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
            yield text_indices[batch], self.network.probabilities(
                _extract_windows(data, starts[batch], ends[batch], WINDOW_BYTES)
            )


def _sample_training_excerpts(docs: DataFrame, max_examples: int) -> pa.Table:
    """Sample (lang, excerpt) by hash from at most `max_examples` distinct texts, roughly balanced across languages."""
    labelled = docs.select("lang", "text").dropna().filter(col("text").rlike(_LETTER))
    lang_counts = stage(
        labelled.groupBy("lang").agg(count_distinct(xxhash64("text")).alias("n_texts"))
    )
    sample_key = shiftrightunsigned(xxhash64("text"), 11) / 2**53 * col("n_texts")
    start = 1 + pmod(F.hash("text"), greatest(F.length("text") - EXCERPT_CHARS, lit(1)))
    return (
        labelled.join(broadcast_if_small(lang_counts), "lang")
        .filter(sample_key < max_examples)
        .select(
            sample_key.alias("draw"),
            "lang",
            substring("text", start, EXCERPT_CHARS).alias("excerpt"),
        )
        .distinct()
        .orderBy("draw", "lang", "excerpt")
        .limit(max_examples)
        .toArrow()
    )


def train_language_identifier(
    docs: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    hidden_size: int = 16,
    n_steps: int = 300,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train an identifier on the rows of `docs` with a non-null `lang` and at least one letter in `text`.

    The network is fitted to a bounded sample: one excerpt of `EXCERPT_CHARS` from each of at most
    `max_examples` deduplicated texts. `hidden_size` is the hidden state size per direction. The defaults
    for it and `n_steps` suit a handful of languages; increase both for more.
    """
    sample = _sample_training_excerpts(docs, max_examples)
    if not sample.num_rows:
        return LanguageIdentifier((UNDETERMINED,), None)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    data, sizes = to_bytes(pc.utf8_lower(sample["excerpt"].combine_chunks()))
    offsets = start_offsets(sizes)
    rng = np.random.default_rng(seed)

    def generate_batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of random windows. About half are spliced with another window to train on language switches."""
        length = _TRAINING_WINDOW_BYTES
        while True:
            indices = rng.integers(len(sizes), size=_TRAINING_BATCH_SIZE)
            starts = offsets[indices] + rng.integers(
                np.maximum(sizes[indices] - length, 0) + 1
            )
            batch = (
                _extract_windows(
                    data, starts, offsets[indices] + sizes[indices], length
                ),
                labels[indices],
            )
            splice_mask = np.arange(length)[:, None] >= rng.integers(
                1, 2 * length, size=len(indices)
            )
            yield tuple(
                np.where(splice_mask, np.roll(values, 1, axis=-1), values)
                for values in batch
            )

    network = ByteNetwork.random(len(languages), hidden_size, rng)
    network.fit(generate_batches(), rates=np.linspace(0.03, 0.002, n_steps).tolist())
    return LanguageIdentifier(tuple(languages), network)


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add `lang_shares` (mean probability per language), `lang_pred` (the most likely language) and its `score`.

    Predictions use the full `text` and no other column. Null texts and texts without letters get `und` with
    score 0, as does every text if the training set was empty. Ties go to the language that sorts first. Rows are
    scored independently, without a shuffle. Other columns pass through unless an output column has the same name.
    """

    def predict_probabilities(texts: pa.Array) -> pa.Array:
        # Round because the last float32 digits depend on a text's position in its batch.
        probs = identifier.shares(texts).round(5)
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * probs.shape[1], probs.ravel()
        )

    languages = lit(list(identifier.languages))
    probs = col("shares")
    has_letter = col("row.text").rlike(_LETTER)
    top_language = languages[array_position(probs, array_max(probs)) - 1]
    output_cols = {
        "lang_pred": when(has_letter, top_language).otherwise(UNDETERMINED),
        "score": when(has_letter, array_max(probs)).otherwise(0.0),
        "lang_shares": when(has_letter, map_from_arrays(languages, probs)),
    }
    return unpack_rows(
        pack_rows(
            docs, shares=map_texts(predict_probabilities, "array<double>", col("text"))
        ).withColumns(output_cols),
        *output_cols
    )


def detect_language_spans(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add `lang_spans`, an array of (start, end, lang) for finding quotations and mixed-language texts.

    Offsets are zero-based code points. Spans cover the full `text` without overlap; null or empty texts have no spans.
    """
    spans = map_texts(
        identifier.spans,
        "array<struct<start: bigint, end: bigint, lang: string>>",
        col("text"),
    )
    return unpack_rows(pack_rows(docs, lang_spans=spans), "lang_spans")
