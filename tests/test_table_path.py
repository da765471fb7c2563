from collections import defaultdict
from datetime import date, datetime

import pytest

from docgrid.plans import monitoring, tables
from docgrid.sinks.warehouse import Warehouse
from docgrid.sources.tables import SCHEMAS
from tests.support import assert_same, run_reference_query, read_rows

RULE = {
    "rule_key": "padrao",
    "name": "Padrao",
    "flavor": "stream",
    "pages": "all",
    "strip_text": "./n",
    "header_areas": ["0,100,90,80"],
    "header_columns": ["10"],
    "main_areas": ["0,70,90,10"],
    "main_columns": ["10,20,30"],
    "small_areas": ["0,5,90,0"],
}


def make_single_document_bucket(
    make_data, *fragments: tuple[int, float, float, str]
) -> str:
    """Create a single-document bucket from (page, midpoint, baseline, text) fragments."""
    return make_data(
        bucket_objects=[(1, "a.pdf", 9, datetime(2024, 12, 2), None, None)],
        extraction_rules=[RULE],
        text_fragments=[
            (1, page, seq, x - 1, x + 1, y, text)
            for seq, (page, x, y, text) in enumerate(fragments)
        ],
    )


def make_data_with_overrides(make_data, data_dir: str, **overrides: list) -> str:
    return make_data(
        **{name: read_rows(data_dir, name) for name in SCHEMAS} | overrides
    )


def test_grid_groups_close_baselines_and_assigns_midpoint_on_separator_to_right_column(
    spark, make_data
):
    data_dir = make_single_document_bucket(
        make_data,
        (1, 10, 60, "Qua.n/t"),
        (1, 15, 58, "b"),
        (1, 30, 56, "c"),
        (1, 25, 53.5, "n"),
    )
    grid_df = tables.grid_cells(spark, data_dir).orderBy("row_idx", "col_idx")
    assert [cell.value for cell in grid_df.collect()] == [
        "",
        "Quat b",
        "",
        "c",
        "",
        "",
        "",
        "",
    ]


def test_drops_columns_sharing_first_column_name_and_does_not_promote_single_row_to_header(
    spark, make_data
):
    data_dir = make_single_document_bucket(
        make_data,
        (1, 15, 60, "A"),
        (1, 15, 50, "kept"),
        (1, 25, 50, "lost"),
        (2, 15, 60, "solo"),
    )
    expected = [
        (0, "A", "kept"),
        (1, "0", ""),
        (1, "1", "solo"),
        (1, "2", ""),
        (1, "3", ""),
    ]
    assert_same(
        tables.stack_page_tables(spark, data_dir).select("row_no", "name", "value"),
        expected,
    )


def test_each_invalid_rule_is_reported_with_its_reason(spark, awkward_data, output):
    tables.load_rules(spark, awkward_data, output=output)
    assert dict(
        Warehouse(spark, output)
        .read("invalid_rules")
        .select("rule_key", "problem")
        .collect()
    ) == {
        "newline": "pages is not a list of pages",
        "spaced": "small_pages is not a list of pages",
        "hole": "main_areas needs four numbers per area",
        "uneven": "main_areas and main_columns differ in length",
        "shout": "header_flavor is neither stream nor lattice",
    }


def test_quarantine_is_overwritten_when_documents_are_repaired(
    spark, awkward_data, make_data, output
):
    objects = [
        row | {"rule_key": None} for row in read_rows(awkward_data, "bucket_objects")
    ]
    for data_dir in (
        awkward_data,
        make_data_with_overrides(make_data, awkward_data, bucket_objects=objects),
    ):
        quarantine_df = monitoring.quarantine_documents(spark, data_dir, output=output)
        assert_same(
            quarantine_df.drop("detail"), run_reference_query(data_dir, "failed_stages")
        )
        assert quarantine_df.filter("coalesce(detail, '') = ''").isEmpty()


@pytest.mark.parametrize("dataset", ["small_data", "awkward_data"])
def test_best_fit_rule_matches_brute_force_search(spark, request, make_data, dataset):
    data_dir = request.getfixturevalue(dataset)
    objects = read_rows(data_dir, "bucket_objects")
    declared_columns = {
        (row["target_table"], row["column_name"])
        for row in read_rows(data_dir, "target_columns")
    }
    scores = defaultdict(lambda: defaultdict(int))
    for rule in set(
        run_reference_query(data_dir, "load_rules")["rule_key"].to_pylist()
    ):
        rule_data_dir = make_data_with_overrides(
            make_data,
            data_dir,
            bucket_objects=[row | {"rule_key": rule} for row in objects],
        )
        for column in run_reference_query(rule_data_dir, "load_names").to_pylist():
            scores[column["doc_id"]][rule] += (
                1
                if (column["target_table"], column["column_name"]) in declared_columns
                else -1
            )

    expected = []
    for row in objects:
        assigned_rule = "padrao" if row["rule_key"] is None else row["rule_key"]
        ranked = sorted(
            (-score, rule != assigned_rule, rule)
            for rule, score in scores[row["doc_id"]].items()
            if score > 0
        )
        expected.append(
            (
                row["doc_id"],
                assigned_rule,
                *((ranked[0][2], -ranked[0][0]) if ranked else (None, None)),
            )
        )
    assert_same(monitoring.best_fit_rule(spark, data_dir), expected)


@pytest.mark.parametrize("dataset", ["medium_data", "awkward_data"])
def test_column_profiles_are_exact_except_for_approx_distinct_count(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    profiles = monitoring.profile_columns(spark, data_dir).collect()
    exact_profiles = run_reference_query(data_dir, "exact_column_profiles")
    assert_same(
        [row[:-1] for row in profiles], exact_profiles.drop_columns("n_distinct")
    )
    distinct_counts = {
        (row["target_table"], row["name"]): row["n_distinct"]
        for row in exact_profiles.to_pylist()
    }
    for row in profiles:
        assert row.approx_distinct == pytest.approx(
            distinct_counts[row.target_table, row.name], rel=0.05, abs=2
        )
