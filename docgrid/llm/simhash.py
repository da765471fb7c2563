"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and anchor points (Afrati et al., 2012).

The anchors are the codewords of a covering code. Each fingerprint has a primary anchor within the covering
radius and is replicated to all anchors within that radius plus the distance threshold. By the triangle
inequality, these include the primary anchor of every near fingerprint, so comparing per anchor finds all matches.

A code over all 64 bits would need about 10,000 replicas per fingerprint at Hamming distance 3. However, two such
fingerprints differ by at most one bit in one of their halves, so each half is covered separately by the Hamming
code of length 31 plus one free bit. This code has radius 1 and 2^27 anchors, and needs about 33 replicas in total.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import add, xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode,
    expr,
    isnull,
    lit,
    posexplode,
    struct,
    xxhash64,
)

from docgrid.llm.batches import (
    map_texts,
    concat_ranges,
    slices_by_size,
    split_on_whitespace,
    start_offsets,
    to_bytes,
)
from docgrid.llm.buckets import (
    TILE_SIZE,
    assign_tiles,
    with_components,
    with_smallest_id,
)
from docgrid.llm.columns import pack_rows, unpack_rows
from docgrid.storage import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
_HALF_BITS = 32
_TILE_SIDES = ("residents", "visitors")
# In a large corpus nearly every anchor has a few random collisions, so small tiles are compared in batches.
_COMPARISONS_AT_ONCE = 1 << 14


def shingle_hashes(
    texts: pa.Array, shingle_words: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's XXH64 hash and text index. A text with fewer than `shingle_words` words is one shingle."""
    words = split_on_whitespace(pc.ascii_lower(texts))
    data, sizes = to_bytes(
        pc.binary_join_element_wise(words.values.cast(pa.string()), "", " ")
    )
    buffer = data.tobytes()
    offsets = np.append(0, np.cumsum(sizes))
    word_counts = words.per_text()
    widths = np.clip(word_counts, 1, shingle_words)
    n_shingles = word_counts - widths + 1
    starts = concat_ranges(start_offsets(word_counts), n_shingles)
    text_indices = np.repeat(np.arange(len(texts)), n_shingles)
    spans = zip(
        offsets[starts].tolist(), (offsets[starts + widths[text_indices]] - 1).tolist()
    )
    hash_fn = xxhash.xxh64_intdigest
    return (
        np.fromiter(
            (hash_fn(buffer[start:end], HASH_SEED) for start, end in spans),
            np.uint64,
            len(starts),
        ),
        text_indices,
    )


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash: the bits set in over half of the shingle hashes. Null and blank texts hash to zero."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        hashes, text_indices = shingle_hashes(texts, shingle_words)
        signs = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1
        bit_scores = [
            np.bincount(text_indices * 256 + byte, minlength=len(texts) * 256).reshape(
                -1, 256
            )
            @ signs
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        return pa.array(np.packbits(np.hstack(bit_scores) > 0).view(np.int64))

    return map_texts(compute_fingerprints, "bigint", text)


def _syndrome(half: Column) -> Column:
    """Compute the Hamming syndrome: the XOR of the set bits' positions. Anchors are the values with syndrome zero."""
    masks = [
        sum(1 << bit for bit in range(_HALF_BITS) if bit >> parity_bit & 1)
        for parity_bit in range(5)
    ]
    return reduce(
        add,
        (
            bit_count(half.bitwiseAND(mask)) % 2 * (1 << parity_bit)
            for parity_bit, mask in enumerate(masks)
        ),
    )


def _flips_by_syndrome(radius: int) -> Column:
    """For each syndrome, list the XOR masks that reach an anchor in at most `radius` bit flips, fewest flips first."""
    flip_masks = [[] for _ in range(_HALF_BITS)]
    for n_bits in range(radius + 1):
        for bits in combinations(range(_HALF_BITS), n_bits):
            flip_masks[reduce(xor, bits, 0)].append(f"{sum(1 << bit for bit in bits)}L")
    return array(*(expr(f"array({', '.join(masks)})") for masks in flip_masks))


def assign_anchor_buckets(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return one row per fingerprint (`node`) and nearby anchor (`bucket`); `is_probe` marks each half's primary anchor."""
    half = expr(
        f"shiftrightunsigned(node, side * {_HALF_BITS}) & {(1 << _HALF_BITS) - 1}"
    )
    flip_masks = _flips_by_syndrome(1 + max_distance // 2)[_syndrome(col("half"))]
    return (
        fingerprints.select("node", explode(lit([0, 1])).alias("side"))
        .withColumn("half", half)
        .select("*", posexplode(flip_masks).alias("rank", "flip"))
        .selectExpr(
            "node", "(half ^ flip) * 2 + side AS bucket", "rank = 0 AS is_probe"
        )
    )


def _tile_side_sizes(tiles: pa.RecordBatch) -> list[np.ndarray]:
    """Return the number of fingerprints on the left (`residents`) and right (`visitors`) side of each tile."""
    return [
        tiles[side].value_lengths().to_numpy().astype(np.int64) for side in _TILE_SIDES
    ]


def _find_near_pairs(
    tiles: pa.RecordBatch, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each tile's (left, right) fingerprint pairs within Hamming distance `max_distance`, as parallel arrays."""
    probes, candidates = (tiles[side].flatten().to_numpy() for side in _TILE_SIDES)

    def find_matches(diff_bits: np.ndarray) -> np.ndarray:
        return np.flatnonzero(
            np.bitwise_count(diff_bits.view(np.uint64)) <= max_distance
        )

    if len(tiles) == 1:
        left, right = np.divmod(
            find_matches(probes[:, None] ^ candidates), len(candidates)
        )
        return probes[left], candidates[right]
    n_probes, n_candidates = _tile_side_sizes(tiles)
    range_starts = np.repeat(start_offsets(n_candidates), n_probes)
    range_sizes = np.repeat(n_candidates, n_probes)
    left = np.repeat(probes, range_sizes)
    right = candidates[concat_ranges(range_starts, range_sizes)]
    matches = find_matches(left ^ right)
    return left[matches], right[matches]


def _spanning_edges(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a minimal edge list, of shape (2, n), with the same connected components as the input pairs."""
    nodes, edges = np.unique(
        np.stack([left, right])[:, left != right], return_inverse=True
    )
    roots = np.arange(len(nodes))
    edges = edges.reshape(2, -1)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Build edges (a, b) between the fingerprints in `node` that give the same connected components as all near pairs.

    Fingerprints are deduplicated, skewed anchor buckets are split into tiles, and each tile emits a spanning
    forest instead of all matching pairs.
    """

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile_slice in slices_by_size(
                np.multiply(*_tile_side_sizes(batch)), _COMPARISONS_AT_ONCE
            ):
                edges = _spanning_edges(
                    *_find_near_pairs(batch[tile_slice], max_distance)
                )
                yield pa.record_batch({"a": edges[0], "b": edges[1]})

    # The fingerprints are small but about to be exploded, so their partitions must not be coalesced by size.
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    distinct_fingerprints = (
        fingerprints.select("node")
        .distinct()
        .repartition(n_partitions, xxhash64("node"))
    )
    tiles = (
        assign_tiles(
            assign_anchor_buckets(distinct_fingerprints, max_distance), tile_size
        )
        .groupBy("bucket", "tile")
        .agg(
            expr("collect_list(node) FILTER (WHERE on_left) AS residents"),
            expr("collect_list(node) FILTER (WHERE on_right) AS visitors"),
        )
    )
    return tiles.select(*_TILE_SIDES).mapInArrow(compare_tiles, "a bigint, b bigint")


def _assign_components(
    docs: DataFrame, name: Column, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's identifier (the `name` expression), its fingerprint as `node`, and its `component`."""
    fingerprints = stage(
        docs.select(name, simhash(col("text"), shingle_words).alias("node"))
    )
    return with_components(
        fingerprints, build_fingerprint_edges(fingerprints, max_distance)
    )


def simhash_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row of `docs` (doc_id, text); other columns are ignored.

    Fingerprints match within Hamming distance `max_distance`, and `component_id` is the smallest doc_id in the
    connected component. Null and blank texts have fingerprint zero and are matched like any other text.
    Duplicate rows are preserved. A row with a null doc_id can connect other rows but never supplies the component id.
    """
    components = with_smallest_id(
        _assign_components(docs, col("doc_id"), shingle_words, max_distance),
        "component_id",
    )
    return components.select("doc_id", col("node").alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to exactly one row per component, keeping all columns of a row with the smallest doc_id (nulls last).

    This also holds with duplicate rows or ids. The texts are shuffled once.
    """
    # Use flat join keys: a struct read back from storage has a different type, which would shuffle the texts again.
    join_keys = {"id_hash": xxhash64("doc_id"), "text_hash": xxhash64("text")}
    sort_key = struct(
        isnull("doc_id").alias("unnamed"),
        "doc_id",
        *(key.alias(name) for name, key in join_keys.items()),
    )
    components = _assign_components(
        docs, sort_key.alias("identity"), shingle_words, max_distance
    )
    representatives = (
        components.groupBy("component")
        .agg(F.min("identity").alias("identity"))
        .select("identity.*")
    )
    return unpack_rows(
        pack_rows(docs, **join_keys)
        .dropDuplicates(list(join_keys))
        .join(representatives, list(join_keys), "left_semi")
    )
