"""Pack documents into training sequences using best-fit decreasing (Ding et al., 2024).

Only documents longer than a sequence are split, into full-window chunks and a remainder. Chunks are
hash-partitioned into shards of a few thousand documents, enough for best fit to leave almost no gaps. Spark sorts
each shard by length, and the chunks are streamed through a segment tree of open sequences. Token ids are stored
in binary as little-endian unsigned 32-bit integers.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from docgrid.llm.batches import from_bytes, concat_ranges, text_slices
from docgrid.llm.tokens import ID_TYPE, Encoder

WINDOW = 2048
END_ID = 1
DOCS_PER_SHARD = 4096

_CHUNK_SCHEMA = "start bigint, length bigint, doc_tokens bigint, token_ids binary"


class BestFitPacker:
    """Best-fit bin packer that indexes open sequences by remaining capacity in a max segment tree."""

    def __init__(self, window: int):
        self._window = window
        self._n_leaves = 1 << window.bit_length()
        self._tree = [0] * (2 * self._n_leaves)
        self._by_capacity: dict[int, list[int]] = defaultdict(list)
        self._n_sequences = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the fullest sequence that has room, or to a new one, and return (sequence, offset)."""
        if self._tree[1] >= length:
            node = 1
            while node < self._n_leaves:
                node = 2 * node + (self._tree[2 * node] < length)
            capacity = node - self._n_leaves
            sequence = self._by_capacity[capacity].pop()
            self._refresh(capacity)
        else:
            sequence = self._n_sequences
            capacity = self._window
            self._n_sequences += 1
        if capacity > length:
            self._by_capacity[capacity - length].append(sequence)
            self._refresh(capacity - length)
        return sequence, self._window - capacity

    def _refresh(self, capacity: int) -> None:
        node = self._n_leaves + capacity
        self._tree[node] = capacity if self._by_capacity[capacity] else 0
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])


def _occurrence_numbers(values: pa.Array, seen_counts: Counter) -> np.ndarray:
    """Return each value's zero-based occurrence number, continuing from and updating `seen_counts`."""
    occurrences = []
    for value in values.to_pylist():
        occurrences.append(seen_counts[value])
        seen_counts[value] += 1
    return np.array(occurrences, np.int64)


def _split_into_chunks(
    docs: DataFrame, tokenizer_definition: str, window: int, end_id: int
) -> DataFrame:
    """Tokenize each document and split it into chunks of at most `window` tokens.

    `salt` numbers the duplicate rows within a task to spread them across shards. A retried task produces
    the same chunks even if its rows arrive in a different order.
    """

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_definition)
        seen_counts = Counter()
        for batch in batches:
            salts = _occurrence_numbers(batch["digest"], seen_counts)
            row_offset = 0
            for texts in text_slices(batch["text"]):
                token_ids, token_counts = encoder.encode(texts)
                n_chunks = token_counts // window + 1
                doc_indices = row_offset + np.repeat(np.arange(len(texts)), n_chunks)
                starts = concat_ranges(0, n_chunks) * window
                doc_tokens = np.repeat(token_counts + 1, n_chunks)
                lengths = np.minimum(doc_tokens - starts, window)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(doc_indices),
                        "start": starts,
                        "length": lengths,
                        "doc_tokens": doc_tokens,
                        "token_ids": from_bytes(
                            np.insert(token_ids, np.cumsum(token_counts), end_id),
                            lengths,
                        ),
                        "salt": salts[doc_indices],
                    }
                )
                row_offset += len(texts)
        # Release memory explicitly; the Python worker outlives the task and would otherwise hold it while idle.
        del encoder
        pa.default_memory_pool().release_unused()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    hashed_docs = docs.select(
        "doc_id", "text", xxhash64("doc_id", "text").alias("digest")
    )
    return hashed_docs.mapInArrow(
        chunk_partition, f"doc_id {id_type}, {_CHUNK_SCHEMA}, salt bigint"
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    window: int = WINDOW,
    end_id: int = END_ID,
    docs_per_shard: int = DOCS_PER_SHARD,
) -> DataFrame:
    """Pack `docs` (doc_id, text) into sequences, returning one row per chunk.

    The output columns are doc_id, start, length, doc_tokens, token_ids, sequence_id and offset.

    Each text is fully tokenized and terminated with `end_id`, so a null or empty text yields only that token. Every
    token belongs to exactly one chunk, and the chunks of a sequence are contiguous from offset 0. Sequence ids are
    unique but not consecutive. Rows with a duplicate or null doc_id are all packed. As long as rows are unique,
    the result is independent of input order and partitioning. Other columns are ignored.
    """
    n_shards = max(round(docs.count() / docs_per_shard), 1)
    n_partitions = min(
        n_shards, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    chunks = _split_into_chunks(
        docs, Path(tokenizer_file).read_text(encoding="utf-8"), window, end_id
    )
    sorted_chunks = (
        chunks.withColumn("draw", xxhash64("doc_id", "start", "salt", "token_ids"))
        .withColumn("shard", pmod("draw", lit(n_shards)).cast("int"))
        .repartitionById(n_partitions, "shard")
        .sortWithinPartitions("shard", desc("length"), "draw")
        .drop("draw", "salt")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_packer = lru_cache(maxsize=1)(lambda shard: BestFitPacker(window))
        for batch in batches:
            shards, lengths = batch["shard"].to_pylist(), batch["length"].to_pylist()
            sequence_indices, offsets = np.array(
                [
                    get_packer(shard).place(length)
                    for shard, length in zip(shards, lengths)
                ]
            ).T
            packed_batch = batch.append_column(
                "sequence_id", pa.array(sequence_indices * n_shards + shards)
            )
            yield packed_batch.append_column("offset", pa.array(offsets)).drop_columns(
                "shard"
            )

    return sorted_chunks.mapInArrow(
        pack_partition,
        f"{sorted_chunks.drop('shard').schema.toDDL()}, sequence_id bigint, offset bigint",
    )


def build_padded_sequences(
    chunks: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed chunks into training rows (sequence_id, n_tokens, offsets, token_ids).

    Each sequence is padded to `window` unless its length is a power of two. `offsets` holds the start of each chunk.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "token_ids")))
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces")
    )
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, chunk: concat(acc, chunk)
    )
    n_bytes = (
        when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window)
        * ID_TYPE.itemsize
    )
    padded = rpad(
        token_ids, n_bytes.cast("int"), lit(np.array(pad_id, ID_TYPE).tobytes())
    ).alias("token_ids")
    return sequences.select(
        "sequence_id", "n_tokens", col("pieces.offset").alias("offsets"), padded
    )
