from collections import Counter, defaultdict
from random import Random

import pytest
import xxhash

from docgrid.llm import simhash
from docgrid.llm.buckets import assign_tiles
from docgrid.llm.queries import near_duplicate_components
from docgrid.operators import joins
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    create_df,
    make_edge_case_rows,
    prose,
    expected_component_ids,
    with_clashing_columns,
    words,
)
from tests.support import assert_same, max_partition_fraction, read_rows, settings


def fingerprint(text: str | None) -> int:
    tokens = words(text, lower=True)
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def expected_components(rows: list[tuple]) -> list[tuple]:
    ids = [row[0] for row in rows]
    fingerprints = [fingerprint(row[1]) for row in rows]
    return list(
        zip(
            ids,
            fingerprints,
            expected_component_ids(
                ids, fingerprints, lambda a, b: (a ^ b).bit_count() <= 3
            ),
        )
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(1)
    revisions = [prose(rng, 400)]
    for _ in range(60):
        revisions.append(apply_random_edits(rng, revisions[-1], 1))
    return [
        *enumerate([*revisions, *revisions[:5], *(prose(rng, 30) for _ in range(20))]),
        *make_edge_case_rows(),
    ]


def test_components_match_all_pairs_reference(spark, rows):
    actual_df = simhash.simhash_components(
        with_clashing_columns(documents(spark, rows))
    )
    assert_same(
        actual_df,
        [
            (doc_id, to_signed_int64(bits), component_id)
            for doc_id, bits, component_id in expected_components(rows)
        ],
    )


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark, rows):
    docs = with_clashing_columns(documents(spark, rows))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated = simhash.drop_near_duplicates(docs)
        # Expect one shuffle for the documents and one for the narrow table of retained rows.
        assert (
            deduplicated._jdf.queryExecution()
            .executedPlan()
            .toString()
            .count("hashpartitioning(id_hash")
            == 2
        )
        deduplicated = deduplicated.toArrow()
    assert deduplicated.column_names == docs.columns and set(
        deduplicated["identity"].to_pylist()
    ) == {"mine"}
    component_by_row = {
        row: component
        for row, (*_, component) in zip(
            rows, expected_components([(i, row[1]) for i, row in enumerate(rows)])
        )
    }
    first_id_by_row = {
        row: first_id for row, (*_, first_id) in zip(rows, expected_components(rows))
    }
    retained_rows = list(
        zip(deduplicated["doc_id"].to_pylist(), deduplicated["text"].to_pylist())
    )
    assert sorted(component_by_row[row] for row in retained_rows) == sorted(
        set(component_by_row.values())
    )
    assert all(row[0] == first_id_by_row[row] for row in retained_rows)


@pytest.mark.parametrize(
    "max_distance, at_once", [(0, 10_000), (3, 10_000), (4, 10_000), (3, 1)]
)
def test_fingerprint_edges_preserve_components_with_skewed_buckets(
    spark, monkeypatch, max_distance, at_once
):
    monkeypatch.setattr(simhash, "_COMPARISONS_AT_ONCE", at_once)
    rng, values = Random(2), [0, 2**64 - 1]
    for _ in range(300):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    values = sorted(
        {*values, *(0xABCDEF12 << 32 | low_bits for low_bits in range(200))}
    )
    fingerprints_df = create_df(
        spark, [(to_signed_int64(value),) for value in values], "node bigint"
    )
    edge_rows = simhash.build_fingerprint_edges(
        fingerprints_df, max_distance, tile_size=64
    ).collect()
    edges = {frozenset((a % 2**64, b % 2**64)) for a, b in edge_rows}
    expected = expected_component_ids(
        values, values, lambda a, b: (a ^ b).bit_count() <= max_distance
    )
    assert (
        expected_component_ids(values, values, lambda *pair: frozenset(pair) in edges)
        == expected
    )


def test_skewed_bucket_is_split_into_small_tiles_covering_each_pair_once(spark):
    entries = spark.range(300).selectExpr(
        "0 as bucket", "id as node", "id % 2 = 0 as is_probe"
    )
    tiles = defaultdict(list)
    for entry in assign_tiles(entries, tile_size=20).collect():
        tiles[entry.tile].append(entry)
    candidate_pairs = [
        (a.node, b.node)
        for tile in tiles.values()
        for a in tile
        if a.on_left
        for b in tile
        if b.on_right
    ]
    assert Counter(candidate_pairs) == Counter(
        (a, b) for a in range(0, 300, 2) for b in range(300)
    )
    assert max(map(len, tiles.values())) < 80


def test_skewed_bucket_is_spread_across_partitions_without_broadcast(
    spark, monkeypatch
):
    entries = spark.range(300).selectExpr(
        "id div 299 as bucket", "id as node", "id % 2 = 0 as is_probe"
    )
    expected = assign_tiles(entries, tile_size=20).toArrow()
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    large_input_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, large_input_conf):
        tiles = assign_tiles(entries, tile_size=20)
        assert (
            max_partition_fraction(tiles) < 0.5
            and max_partition_fraction(tiles.groupBy("bucket", "tile").count()) < 0.5
        )
        assert_same(tiles, expected)


def test_empty_input_returns_empty_result(spark):
    assert simhash.simhash_components(documents(spark, [])).isEmpty()


def test_job_formats_fingerprints_as_hex(spark, small_data):
    expected = expected_components(
        [(row["doc_id"], row["text"]) for row in read_rows(small_data, "documents")]
    )
    assert_same(
        near_duplicate_components(spark, small_data),
        [
            (doc_id, f"{bits:016x}", component_id)
            for doc_id, bits, component_id in expected
        ],
    )
