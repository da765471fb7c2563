"""Vectorised text processing on Arrow batches. Null texts are treated as empty, and texts are never truncated."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 2 << 20
BATCH_BYTES = 8 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, since both the JVM and Python hold batches off-heap."""
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, BATCH_BYTES)


def slices_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Return consecutive slices that each total about `target_size`, exceeding it by at most one item."""
    boundaries = np.flatnonzero(np.diff(start_offsets(sizes) // target_size)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(sizes)])
    ]


def start_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each item's start offset (the exclusive prefix sum of `sizes`)."""
    return np.cumsum(sizes, dtype=np.int64) - sizes


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes`."""
    return np.arange(sizes.sum()) + np.repeat(starts - start_offsets(sizes), sizes)


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield slices of about `target_bytes`, so that working memory is independent of Spark's batch size."""
    texts = texts.fill_null("")
    return (
        texts[chunk]
        for chunk in slices_by_size(pc.binary_length(texts).to_numpy(), target_bytes)
    )


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column
) -> Column:
    """Apply `func` to slices of a text column in an Arrow UDF. It must return one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in text_slices(texts)])

    return arrow_udf(apply, return_type)(text)


def to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the byte length of each value."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def from_bytes(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split `data` into consecutive binary values, with `sizes` giving the number of elements in each."""
    offsets = np.append(0, np.cumsum(sizes, dtype=np.int64)) * data.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )


class Words(NamedTuple):
    """Flattened words from a batch of texts, in order; `owners` holds the index of each word's parent text."""

    values: pa.Array
    owners: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, token_lists: pa.ListArray) -> "Words":
        """Flatten per-text token lists, dropping empty tokens."""
        values = token_lists.flatten()
        mask = pc.binary_length(values).to_numpy() > 0
        return cls(
            values.filter(mask),
            pc.list_parent_indices(token_lists).to_numpy()[mask],
            len(token_lists),
        )

    def per_text(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Return the word count of each text, or the sum of its word weights if `weights` is given."""
        totals = np.bincount(self.owners, weights, self.n_texts)
        return totals.astype(
            np.float64
            if weights is not None and weights.dtype.kind == "f"
            else np.int64
        )


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace."""
    return Words.of(pc.ascii_split_whitespace(texts))


def split_on_non_alphanumeric(texts: pa.Array) -> pa.ListArray:
    """Lowercase texts and split on each character that is not a letter, mark or digit, keeping empty tokens."""
    return pc.split_pattern(
        pc.utf8_lower(pc.replace_substring_regex(texts, r"[^\pL\pM\pN ]", " ")), " "
    )


def plain_words(texts: pa.Array) -> Words:
    """Tokenise texts into lowercase words made of letters, marks and digits."""
    return Words.of(split_on_non_alphanumeric(texts))
