"""Scalability tests: large groups span partitions, broadcasts are size-checked and long chains converge quickly."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, last, sort_array

from docgrid.operators import components, grid, joins, lattice, pages, regions, sections
from docgrid.operators.blocks import last_non_null, with_running_aggregates
from docgrid.pipeline import Collection
from docgrid.plans import ingest, layouts, tables
from docgrid.sinks.warehouse import Warehouse
from docgrid.sources.tables import Inputs
from docgrid.storage import stage
from docgrid.streaming.service import count_stored_rows
from tests.support import (
    assert_same,
    run_reference_query,
    max_partition_fraction,
    read_rows,
    settings,
)


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_blockwise_running_aggregates_match_window_functions(spark):
    df = spark.range(-200, 200).selectExpr(
        "nullif(pmod(id, 3), 0) as g", "id", "if(pmod(id, 37) < 3, id, null) as v"
    )
    preceding_window = (
        Window.partitionBy("g").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    )
    aggregates = {"total": (F.sum, col("v")), "last": last_non_null(col("v"), "id")}
    actual = with_running_aggregates(df, ["g"], ["id"], expr("id div 9"), **aggregates)
    expected = df.select(
        "id", F.sum("v").over(preceding_window), last("v", True).over(preceding_window)
    )
    assert_same(actual.select("id", "total", "last.value"), expected)


def test_long_section_is_parsed_across_partitions(spark, make_data):
    body_pages = [(1, page, f" x\n{page}") for page in range(2, 20_000)]
    data_dir = make_data(
        page_texts=[(1, 1, "C/V"), *body_pages, (1, 20_000, " x\nPosição Ajuste")]
    )
    parsed_df = sections.text_rows(
        stage(sections.section_parts(Inputs(spark, data_dir)["page_texts"]))
    )
    assert max_partition_fraction(parsed_df) < 0.4
    assert_same(
        parsed_df.select("row_no", "tokens"),
        [(page - 2, [str(page), "x"]) for _, page, _ in body_pages],
    )


def test_long_document_tables_are_stacked_across_partitions(
    spark, make_data, small_data
):
    fragments = [(1, page, 0, 60, 70, 640, str(page)) for page in range(1, 20_000)]
    rules = read_rows(small_data, "extraction_rules")
    data_dir = make_data(
        bucket_objects=[{"doc_id": 1}], text_fragments=fragments, extraction_rules=rules
    )
    collection = Collection.of_bucket(spark, data_dir)
    stacked_df = regions.stack_tables(stage(collection.page_tables()))
    assert max_partition_fraction(stacked_df) < 0.4
    assert_same(
        stacked_df.select("page", "rows_before"),
        [(page, page - 1) for page in range(1, 20_000)],
    )


def test_join_aggregate_splits_skewed_partitions(spark):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, id, 0) as k", "sha(string(id)) as payload"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in get_final_plan(
            joins.join_aggregate(df, df.groupBy("k").count(), ["k"])
        )


def test_grid_cells_shuffles_fragments_once_and_builds_grid_once(spark, small_data):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(tables.grid_cells(spark, small_data))
    post_aggregation_plan = plan[: plan.index("collect_set")]
    assert "Exchange" not in post_aggregation_plan and "Python" not in plan
    assert plan.count("array_join") == 1 and plan.count("text_fragments") == 1


def test_headings_are_shuffled_once_as_arrays_into_bounded_partitions(
    spark, awkward_data, monkeypatch
):
    page_tables = stage(Collection.of_bucket(spark, awkward_data).page_tables())
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(regions.load_names(page_tables))
    assert plan.count("Exchange") == 1 and plan.index("posexplode") < plan.index(
        "Exchange"
    )
    monkeypatch.setattr(
        regions, "TABLES_PER_TASK", page_tables.filter("n_rows > 0").count() // 10
    )
    assert regions.load_names(page_tables).rdd.getNumPartitions() >= 10


def test_fragments_are_filtered_before_page_aggregation(
    spark, medium_data, monkeypatch
):
    input_dfs, page_pieces = [], pages.page_pieces
    monkeypatch.setattr(
        pages,
        "page_pieces",
        lambda df, *args: input_dfs.append(df) or page_pieces(df, *args),
    )
    for job in (
        tables.grid_cells,
        tables.document_header,
        tables.main_rows_wide,
        layouts.learn_separators,
    ):
        job(spark, medium_data)
    n_total, n_header, n_main, n_train = (df.count() for df in input_dfs)
    assert (
        n_header < 0.4 * n_total and n_main < 0.75 * n_total and n_train < 0.6 * n_total
    )


def test_merging_scan_areas_into_one_bounding_box_preserves_results(
    spark, awkward_data, monkeypatch
):
    monkeypatch.setattr(grid, "MAX_SCAN_BOXES", 1)
    assert_same(
        tables.grid_cells(spark, awkward_data),
        run_reference_query(awkward_data, "grid_cells"),
    )


def test_key_set_too_large_to_broadcast_prefilters_without_a_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10)
    monkeypatch.setattr(joins, "MAX_LISTED_KEYS", 200)
    filtered_df = joins.KeySet(spark.range(0, 100_000, 50), "id").narrow(
        spark.range(100_000)
    )
    assert (
        filtered_df.filter("id % 50 = 0").count() == 2000 and filtered_df.count() < 2100
    )
    assert "hashpartitioning" not in get_final_plan(filtered_df)


def test_sparse_key_filter_skips_files_without_matches(spark):
    cells = stage(
        spark.range(200_000, numPartitions=10).selectExpr(
            "xxhash64(id div 20) as doc_id"
        )
    )
    filtered_df = joins.KeySet(
        spark.range(1000).selectExpr("xxhash64(id) as doc_id"), "doc_id"
    ).narrow(cells)
    assert len(filtered_df.collect()) == 20_000
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.longMetric("numOutputRows").value() == 20_000


def test_dense_page_figure_labels_match_single_flood_fill(monkeypatch):
    monkeypatch.setattr(lattice, "SEGMENTS_PER_CELL", 20)
    rng = np.random.default_rng(1)
    (left, bottom), length, horizontal = (
        rng.integers(0, 300, (2, 900)),
        rng.integers(1, 25, 900),
        rng.random(900) < 0.5,
    )
    bounds = left, left + length * horizontal, bottom, bottom + length * ~horizontal
    assert (lattice._label_figures(*bounds) == lattice._flood_fill(*bounds)).all()


def test_region_status_does_not_build_grids(spark, small_data):
    assert "grid" not in get_final_plan(
        tables.region_status(spark, small_data)
    ).replace("docgrid", "")


@pytest.mark.parametrize(
    "n_keys, limit, strategy",
    [(3, 10**6, "In(doc_id"), (500, 10**6, "Broadcast"), (500, 10, "SortMerge")],
)
def test_key_set_selects_join_strategy_by_size(
    spark, medium_data, monkeypatch, n_keys, limit, strategy
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    monkeypatch.setattr(joins, "MAX_LISTED_KEYS", 200)
    objects = Inputs(spark, medium_data)["bucket_objects"]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = joins.KeySet(objects.limit(n_keys), "doc_id").restrict(objects)
        assert strategy in get_final_plan(filtered_df)
    assert filtered_df.count() == n_keys


def test_ingestion_matches_reference_with_broadcast_disabled(
    spark, awkward_data, output, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "MAX_LISTED_KEYS", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        ledger = ingest.ingest_queue_batch(spark, awkward_data, output=output)
    assert_same(ledger, run_reference_query(awkward_data, "ingest_queue_batch"))
    assert_same(
        count_stored_rows(Warehouse(spark, output)),
        run_reference_query(awkward_data, "ingest_after_restart"),
    )


@pytest.mark.parametrize("prepare", [joins.lookup_table, joins.broadcast_if_small])
def test_oversized_lookup_table_is_not_truncated_or_broadcast(
    spark, monkeypatch, prepare
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in get_final_plan(
            spark.range(99).join(prepare(spark.range(3)), "id")
        )
        joined_df = spark.range(20_000).join(prepare(spark.range(20_000)), "id")
        assert (
            "Broadcast" not in get_final_plan(joined_df) and joined_df.count() == 20_000
        )


def test_connected_components_converges_quickly_on_chain_and_star_graphs(
    spark, monkeypatch
):
    nodes = Random(1).sample(range(10**6), 6000)
    chain = nodes[:3000]
    star = nodes[3000:-2]
    pair = nodes[-2:]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star), tuple(pair)]
    staged_dfs = []
    monkeypatch.setattr(
        components, "stage", lambda df: staged_dfs.append(df) or stage(df)
    )
    components_df = components.connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    groups = (
        components_df.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .drop("component")
    )
    assert_same(groups, [(sorted(component),) for component in (chain, star, pair)])
    assert len(staged_dfs) < 40
