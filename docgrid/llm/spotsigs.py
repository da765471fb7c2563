"""Document fingerprinting with SpotSigs (Theobald, Siddharth and Paepcke, 2008), using only built-in Spark functions.

A signature is a common word (the anchor) plus the chain of content words that follows it. Anchors are frequent
in prose; in spans without them, such as lists, tables and other languages, anchors are selected by hash.
Fingerprint similarity only approximates text similarity, so near-duplicate detection uses the full shingle sets.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_min,
    array_prepend,
    bit_count,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    lower,
    row_number,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from docgrid.llm.buckets import (
    TILE_SIZE,
    assign_tiles,
    with_components,
    with_smallest_id,
)
from docgrid.llm.columns import let, stage_with_keys
from docgrid.operators.joins import KeySet, broadcast_if_small, join_aggregate
from docgrid.storage import new_scratch_path, stage, temporary_scratch

MIN_SIMILARITY = 0.8
SHINGLE_WORDS = 5

# English, German, French and Spanish articles, one language per line.
ARTICLES = """
    a an the
    der die das den dem des ein eine
    le la les un une
    el los las una
""".split()

# Other frequent function words in the same languages, one language per line.
FUNCTION_WORDS = """
    and are as at be by for from in is it of on or that this to was with
    als auf für im ist mit nicht sich und von zu
    au avec dans de du en est et pas pour que qui sur
    al con del es no para por se su y
""".split()

_SKETCH_WORDS = 4


@dataclass(frozen=True)
class SpotSigsConfig:
    """Signature extraction settings. A chain takes every `distance`-th word, skipping anchors and stop words."""

    anchors: tuple[str, ...] = tuple(ARTICLES)
    stop_words: tuple[str, ...] = tuple(FUNCTION_WORDS)
    chain_length: int = 4
    distance: int = 1


def _tokenize(text: Column, stop_words: Iterable[str] = ()) -> Column:
    return F.filter(
        split(lower(text), r"[^\p{L}\p{M}\p{N}]+"),
        lambda word: ~word.isin(sorted({"", *stop_words})),
    )


def spot_signatures(text: Column, config: SpotSigsConfig = SpotSigsConfig()) -> Column:
    """Return the full text's distinct signatures as sorted 64-bit hashes, ignoring case and punctuation.

    The start of the text counts as an anchor. In gaps not covered by an anchor's chain, any word can be an anchor:
    for each word there, the minimum signature containing it is kept (winnowing; Schleimer, Wilkerson and Aiken, 2003).
    At distance 1, every content word is therefore part of a signature, and an edit changes only nearby signatures.
    The result is never empty: a text with no usable words, including a null or empty text, is hashed as a whole.
    """
    chain_span = config.chain_length * config.distance

    def hash_chain(anchor: Column, content: Column, start: Column) -> Column:
        offsets = range(config.distance - 1, chain_span, config.distance)
        return xxhash64(anchor, *(get(content, start + offset) for offset in offsets))

    def winnow_gaps(content: Column, starts: Column) -> Column:
        def find_gap(start: Column, end: Column) -> Column:
            return when(start + chain_span < end, sequence(start + chain_span, end - 1))

        def select_min_hash(hashes: Column, pos: Column) -> Column:
            return array_min(
                array(
                    *(
                        get(hashes, pos - offset)
                        for offset in range(0, chain_span + 1, config.distance)
                    )
                )
            )

        gaps = zip_with(
            array_prepend(starts, 0), array_append(starts, size(content)), find_gap
        )
        gap_positions = flatten(array_compact(gaps))
        start_words = F.slice(content, 1, greatest(size(content) - chain_span, lit(0)))
        hashes = transform(
            start_words, lambda word, pos: hash_chain(word, content, pos + 1)
        )
        return let(
            hashes,
            lambda hashes: transform(
                gap_positions, lambda pos: select_min_hash(hashes, pos)
            ),
        )

    def build_signatures(
        words: Column, content: Column, anchor_positions: Column
    ) -> Column:
        hashes = transform(
            anchor_positions,
            lambda pos, anchor_idx: hash_chain(words[pos], content, pos - anchor_idx),
        )
        starts = transform(anchor_positions, lambda pos, anchor_idx: pos - anchor_idx)
        return concat(
            array(hash_chain(lit(""), content, lit(0))),
            hashes,
            winnow_gaps(content, starts),
        )

    def extract_signatures(words: Column) -> Column:
        content = F.filter(words, lambda word: ~word.isin(*config.anchors))
        anchor_positions = array_compact(
            transform(words, lambda word, pos: when(word.isin(*config.anchors), pos))
        )
        signatures = let(
            content,
            lambda content: let(
                anchor_positions,
                lambda positions: build_signatures(words, content, positions),
            ),
        )
        return when(size(words) > 0, signatures).otherwise(array(xxhash64(full_text)))

    full_text = coalesce(text, lit(""))
    return sort_array(
        array_distinct(
            let(
                _tokenize(full_text, {*config.stop_words} - {*config.anchors}),
                extract_signatures,
            )
        )
    )


def shingles(text: Column) -> Column:
    """Return the text's distinct five-word shingles as sorted 64-bit hashes, ignoring case and punctuation.

    The result is never empty: a shorter text forms one shingle, and a text with no words is hashed as a whole.
    """

    def extract_shingles(words: Column) -> Column:
        def hash_shingle(word: Column, pos: Column) -> Column:
            return xxhash64(
                word, *(get(words, pos + offset) for offset in range(1, SHINGLE_WORDS))
            )

        start_words = F.slice(
            words, 1, greatest(size(words) - SHINGLE_WORDS + 1, lit(1))
        )
        return when(size(words) > 0, transform(start_words, hash_shingle)).otherwise(
            array(xxhash64(full_text))
        )

    full_text = coalesce(text, lit(""))
    return sort_array(array_distinct(let(_tokenize(full_text), extract_shingles)))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Compute the Jaccard similarity of two signature sets."""
    return let(
        size(array_intersect(left, right)),
        lambda overlap: overlap / (size(left) + size(right) - overlap),
    )


def _as_threshold(min_similarity: float) -> Fraction:
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    return Fraction(min_similarity).limit_denominator()


def _meets_threshold(
    numerator: Column, denominator: Column, threshold: Fraction
) -> Column:
    """Check numerator / denominator >= threshold, using integer arithmetic to avoid rounding errors."""
    return (
        numerator.cast("long") * threshold.denominator
        >= denominator.cast("long") * threshold.numerator
    )


def _keys_with_shared_signatures(rows: DataFrame, min_ratio: Fraction) -> DataFrame:
    """Return the keys of rows (row_key, signatures, size) sharing at least `min_ratio * size` signatures with other rows."""
    unshared_counts = (
        rows.select("row_key", explode("signatures").alias("signature"))
        .groupBy("signature")
        .agg(count("*").alias("n_sets"), F.min("row_key").alias("row_key"))
        .filter("n_sets = 1")
        .groupBy("row_key")
        .agg(count("*").alias("n_unshared"))
    )
    sizes = rows.select("row_key", "size", size("signatures").alias("n_listed")).join(
        unshared_counts, "row_key", "left"
    )
    return sizes.filter(
        _meets_threshold(
            F.expr("n_listed - coalesce(n_unshared, 0)"), col("size"), min_ratio
        )
    ).select("row_key")


def _filter_matchable_rows(rows: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep the rows that share enough signatures with the rest of the corpus to be match candidates."""
    candidate_keys = _keys_with_shared_signatures(
        rows.withColumn("size", size("signatures")), threshold
    )
    return rows.join(broadcast_if_small(stage(candidate_keys)), "row_key")


def _build_prefix_index(signature_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Index each set by its rarest signatures (prefix filtering), in its own length partition and the next.

    Two sets that meet the threshold share one of these signatures and fall in the same or adjacent length
    partitions, so they share a bucket. `rest` counts the set's remaining signatures, including the current one.
    """
    sketch_exprs = (
        F.expr(
            f"bit_xor(if(shiftright(signature, 6) & 3 = {word}, shiftleft(1L, int(signature & 63)), 0L))"
        )
        for word in range(_SKETCH_WORDS)
    )
    postings = signature_sets.select(
        "node",
        size("signatures").alias("size"),
        explode("signatures").alias("signature"),
    )
    frequencies = postings.groupBy("signature").agg(count("*").alias("n_sets"))
    node_window = Window.partitionBy("node")
    length_partition = floor(log(1.001 / float(threshold), "size"))
    return (
        join_aggregate(postings, frequencies, ["signature"])
        .withColumn(
            "rest", row_number().over(node_window.orderBy(desc("n_sets"), "signature"))
        )
        .withColumn("sketch", array(*(expr.over(node_window) for expr in sketch_exprs)))
        .filter(
            (col("n_sets") > 1) & _meets_threshold(col("rest"), col("size"), threshold)
        )
        .withColumn(
            "length_partition", explode(array(length_partition, length_partition + 1))
        )
        .select(
            struct("signature", "length_partition").alias("bucket"),
            "node",
            "size",
            "rest",
            "sketch",
        )
    )


def _may_match(left: Column, right: Column, threshold: Fraction) -> Column:
    """Check whether a pair of index entries can meet the threshold, using two upper bounds on their overlap.

    Positional filter: if this is their first shared signature, the overlap is at most `rest`. Bitmap filter: each
    differing bit in their parity sketches implies a signature that is missing from one set (Sandes et al., 2020).
    """
    total_size = left["size"] + right["size"]
    diff_counts = (
        bit_count(left["sketch"][word].bitwiseXOR(right["sketch"][word]))
        for word in range(_SKETCH_WORDS)
    )
    max_overlap = least(
        left["rest"],
        right["rest"],
        shiftright(total_size - reduce(add, diff_counts), 1),
    )
    return _meets_threshold(max_overlap, total_size - max_overlap, threshold)


def _verify_pairs(
    pairs: DataFrame, signature_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep the pairs (a, b, ...) whose exact Jaccard similarity meets the threshold."""
    pairs = pairs.distinct()
    for side in "ab":
        pairs = pairs.join(
            signature_sets.select(
                col("node").alias(side), col("signatures").alias(f"set_{side}")
            ),
            side,
        )
    overlap = size(array_intersect("set_a", "set_b"))
    total_size = size("set_a") + size("set_b")
    return pairs.filter(
        let(
            overlap,
            lambda n_shared: _meets_threshold(
                n_shared, total_size - n_shared, threshold
            ),
        )
    ).drop("set_a", "set_b")


def _pairs_with_pivots(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each entry with its bucket's pivot: the entry with the fewest signatures rarer than the bucket's."""
    entries = entries.select(
        "bucket", struct("node", "size", "rest", "sketch").alias("entry")
    )
    pivots = entries.groupBy("bucket").agg(
        F.expr("min_by(entry, (entry.size - entry.rest, entry.node)) AS typical")
    )
    return (
        join_aggregate(entries, pivots, ["bucket"])
        .filter(
            F.expr("entry.node != typical.node")
            & _may_match(col("entry"), col("typical"), threshold)
        )
        .selectExpr("entry.node AS a", "typical.node AS b")
    )


def _pairs_across_components(
    entries: DataFrame, threshold: Fraction, tile_size: int
) -> DataFrame:
    """Generate the remaining candidates by pairing entries outside a bucket's largest component with other components."""
    component_sizes = entries.groupBy("bucket", "component").count()
    largest = component_sizes.groupBy("bucket").agg(
        F.expr("max_by(component, (count, component)) AS largest")
    )
    entries = stage(
        join_aggregate(entries, largest, ["bucket"]).withColumn(
            "is_probe", F.expr("component != largest")
        )
    )
    tiles = assign_tiles(entries, tile_size)
    entry = struct("node", "component", "size", "rest", "sketch")
    probes = tiles.filter("on_left").select("bucket", "tile", entry.alias("probe"))
    candidates = tiles.filter("on_right").select(
        "bucket", "tile", "is_probe", entry.alias("other")
    )
    return (
        probes.join(candidates, ["bucket", "tile"])
        .filter("NOT is_probe OR probe.component < other.component")
        .filter(_may_match(col("probe"), col("other"), threshold))
        .selectExpr(
            "probe.node AS a",
            "other.node AS b",
            "probe.component AS from_a",
            "other.component AS from_b",
        )
    )


def cluster_signatures(
    signature_sets: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return (doc_id, class_id) for every row of `signature_sets` (doc_id, signatures); sets must be sorted and non-empty.

    Sets match at a Jaccard similarity of at least `min_similarity`, and `class_id` is the smallest doc_id in the
    connected component. The result is exact without expanding large duplicate groups into all pairs:
    identical sets are deduplicated, a first pass connects most near duplicates to a pivot, and a second pass
    compares only sets that are not yet connected.
    """
    threshold = _as_threshold(min_similarity)
    rows = stage_with_keys(signature_sets.select("doc_id", "signatures"))
    candidates = _filter_matchable_rows(rows, threshold)
    distinct_sets = stage(
        candidates.groupBy("signatures").agg(F.min("row_key").alias("node"))
    )
    entries = stage(_build_prefix_index(distinct_sets, threshold))
    pivot_edges = _verify_pairs(
        _pairs_with_pivots(entries, threshold), distinct_sets, threshold
    )
    pivot_components = stage(with_components(distinct_sets.select("node"), pivot_edges))
    remaining_pairs = _pairs_across_components(
        entries.join(pivot_components, "node"), threshold, tile_size
    )
    component_edges = (
        _verify_pairs(remaining_pairs, distinct_sets, threshold)
        .selectExpr("from_a AS a", "from_b AS b")
        .distinct()
    )
    row_components = (
        candidates.join(distinct_sets, "signatures")
        .join(pivot_components, "node")
        .select("row_key", "component")
    )
    members = rows.join(row_components, "row_key", "left").select(
        "doc_id", coalesce("component", "row_key").alias("node")
    )
    return with_smallest_id(
        with_components(members, component_edges), "class_id"
    ).select("doc_id", "class_id")


def _prefilter_candidates(texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (doc_id, digest, may_match) for every row; `may_match` flags one row per text that may have a near duplicate.

    Only the smallest `1 - threshold + margin` fraction of each text's shingle hashes is compared. There are no false
    negatives: if two sets meet the threshold, at most `1 - threshold` of each set is missing from the other, so both
    prefixes contain their smallest shared shingles, numbering at least `margin` times the size of the larger set.
    """
    spark, margin = texts.sparkSession, threshold / 16

    def take_prefix(shingle_set: Column) -> Column:
        length = (size(shingle_set) * float(1 - threshold + margin)).cast("int") + 1
        return struct(
            size(shingle_set).alias("size"),
            F.slice(shingle_set, 1, length).alias("signatures"),
        )

    prefixes = texts.select(
        "doc_id", "digest", inline(array(let(shingles(col("text")), take_prefix)))
    )
    output_path = new_scratch_path(spark, "screened")
    with temporary_scratch(spark):
        rows = stage_with_keys(prefixes)
        members = rows.drop("size", "signatures")
        first_keys = rows.groupBy("digest").agg(F.min("row_key").alias("row_key"))
        duplicate_keys = stage(
            rows.select("row_key").join(first_keys, "row_key", "left_anti")
        )
        candidate_keys = _keys_with_shared_signatures(
            rows.join(broadcast_if_small(duplicate_keys), "row_key", "left_anti"),
            margin,
        )
        flagged = members.join(
            candidate_keys.withColumn("may_match", lit(True)), "row_key", "left"
        ).drop("row_key")
        flagged.write.parquet(output_path)
    return spark.read.schema(flagged.schema).parquet(output_path)


def cluster_near_duplicates(
    docs: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return (doc_id, class_id) for every row of `docs` (doc_id, text), which is scanned twice; other columns are ignored.

    Equivalent to `cluster_signatures` on the `shingles` of all texts, but only distinct texts that may have a near
    duplicate are compared. Null and empty texts form one cluster. Duplicate rows are preserved.
    A row with a null doc_id can connect other rows but never supplies the `class_id`.
    """
    text = coalesce("text", lit(""))
    texts = docs.select("doc_id", text.alias("text"), sha2(text, 256).alias("digest"))
    flagged = _prefilter_candidates(texts, _as_threshold(min_similarity))
    candidates = (
        KeySet(flagged.filter("may_match"), "digest")
        .narrow(texts)
        .dropDuplicates(["digest"])
    )
    shingle_sets = candidates.select(
        col("digest").alias("doc_id"), shingles(col("text")).alias("signatures")
    )
    clusters = stage(
        cluster_signatures(shingle_sets, min_similarity).toDF("digest", "component")
    )
    members = join_aggregate(flagged, clusters, ["digest"], "left")
    members = members.select(
        "doc_id", coalesce("component", "digest").alias("component")
    )
    return with_smallest_id(members, "class_id").select("doc_id", "class_id")
