"""Tests for the layout learning jobs, evaluated on held-out documents."""

from bisect import bisect_right
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from docgrid.operators.layouts import N_COUNTERS, recurring_texts
from docgrid.plans import layouts, tables
from docgrid.sinks.warehouse import Warehouse
from docgrid.sources.tables import Inputs
from tests.support import assert_same, to_multiset, read_rows, sql


@pytest.fixture(scope="module")
def labels(medium_data) -> list[dict]:
    return read_rows(medium_data, "layout_labels")


def test_layouts_are_predicted_for_held_out_documents(
    spark, medium_data, labels, make_data, output
):
    predictions = layouts.predict_layout(spark, medium_data, output=output).collect()
    predicted = {row.doc_id: row.layout for row in predictions}
    hits = [
        predicted[r["doc_id"]] == r["layout"]
        for r in labels
        if r["fold"] == "test" and r["doc_id"] in predicted
    ]
    assert sum(hits) / len(hits) >= 0.95
    assert all(0 <= row.confidence <= 1 for row in predictions)
    assert_same(
        Warehouse(spark, output).read("layout_accuracy"),
        [(len(hits), sum(hits) / len(hits))],
    )

    fragments = read_rows(medium_data, "text_fragments")
    assert predicted.keys() == {row["doc_id"] for row in fragments}
    masked_labels = [
        row | {"layout": "hidden"} if row["fold"] == "test" else row for row in labels
    ]
    reordered_data = make_data(
        text_fragments=fragments[::-1] + fragments[:5000], layout_labels=masked_labels
    )
    assert_same(layouts.predict_layout(spark, reordered_data), predictions)


@pytest.mark.parametrize(
    "training, expected",
    [([], None), ([(9, "a", "train")], "a"), ([(1, "b", "train")], "b")],
)
def test_prediction_handles_empty_or_minimal_training_data(
    spark, make_data, training, expected
):
    data_dir = make_data(
        text_fragments=[(1, 1, 0, 0, 1, 1e300, "x"), (2, 1, 0, 0, 1, 0, None)],
        layout_labels=training,
    )
    assert_same(
        layouts.predict_layout(spark, data_dir).drop("confidence"),
        [(1, expected), (2, expected)],
    )


def test_clusters_match_layout_labels(spark, medium_data, labels, make_data):
    rows = layouts.cluster_layouts(spark, medium_data).collect()
    label_by_doc = {row["doc_id"]: row["layout"] for row in labels}
    clusters = defaultdict(list)
    for row in rows:
        clusters[row.cluster_id].append(row)
    assert len(clusters) <= 12
    for cluster_id, members in clusters.items():
        assert cluster_id == min(row.doc_id for row in members)
        assert {row.cluster_size for row in members} == {len(members)}
        assert sum(row.is_example for row in members) == 1
    label_counts = [
        Counter(label_by_doc[r.doc_id] for r in members if r.doc_id in label_by_doc)
        for members in clusters.values()
    ]
    assert sum(
        max(counts.values(), default=0) for counts in label_counts
    ) >= 0.95 * sum(map(Counter.total, label_counts))

    fragments = read_rows(medium_data, "text_fragments")
    assert_same(
        layouts.cluster_layouts(
            spark, make_data(text_fragments=fragments[::-1] + fragments[:5000])
        ),
        rows,
    )


@pytest.mark.parametrize("text", [None, "same"])
def test_identical_documents_form_one_cluster(spark, make_data, text):
    data_dir = make_data(
        text_fragments=[(doc_id, 1, 0, 0, 1, 0, text) for doc_id in (4, 5)]
    )
    assert_same(
        layouts.cluster_layouts(spark, data_dir), [(4, 4, 2, True), (5, 4, 2, False)]
    )


def separators_fit(fragments: list[dict], separators: list[float]) -> bool:
    positions = [
        (f["page"], bisect_right(separators, (f["x0"] + f["x1"]) / 2), f["y0"])
        for f in fragments
    ]
    return (
        len({column for _, column, _ in positions}) == len(separators) + 1
        and not any(f["x0"] < x < f["x1"] for f in fragments for x in separators)
        and not any(
            a[:2] == b[:2] and b[2] - a[2] <= 2 for a, b in pairwise(sorted(positions))
        )
    )


def test_learned_separators_fit_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    separators = defaultdict(list)
    documents = defaultdict(list)
    for row in layouts.learn_separators(spark, data_dir).orderBy("sep_idx").collect():
        separators[row.layout].append(row.x)
    trade_fragments_query = r"""
        SELECT DISTINCT f.*, layout
        FROM text_fragments f JOIN text_fragments side USING (doc_id, page) JOIN layout_labels USING (doc_id)
        WHERE fold = 'test' AND abs(f.y0 - side.y0) <= 2 AND regexp_matches(f.text, '[^\s\pZ]')
          AND regexp_full_match(side.text, '[\s\pZ]*[CV][\s\pZ]*')
    """
    for fragment in sql(data_dir, trade_fragments_query).to_pylist():
        documents[fragment["layout"], fragment["doc_id"]].append(fragment)
    assert separators.keys() == {layout for layout, _ in documents}
    for layout, xs in separators.items():
        assert xs == sorted(set(xs))
        fit_results = [
            separators_fit(fragments, xs)
            for key, fragments in documents.items()
            if key[0] == layout
        ]
        assert sum(fit_results) >= 0.7 * len(fit_results)


def test_table_detection_ignores_prose(spark, make_data):
    prose = [(50, 400, 700), (50, 90, 688), (95, 380, 688)]
    wide_table = [
        (x, x + width, y)
        for y, width in ((600, 30), (588, 20), (564, 40))
        for x in (50, 150, 250)
    ]
    wrapped_cell = [(150, 170, 576)]
    narrow_table = [(x, x + 20, y) for y in (550, 538) for x in (400, 500)]
    fragments = [
        (1, 1, seq, *pos, "x")
        for seq, pos in enumerate(prose + wide_table + wrapped_cell + narrow_table)
    ]
    assert_same(
        layouts.detect_table_areas(
            spark, make_data(text_fragments=fragments + fragments[:5])
        ),
        [
            (1, 1, 0, 48, 602, 292, 562, 3, 3, [120, 220]),
            (1, 1, 1, 398, 552, 522, 536, 2, 2, [460]),
        ],
    )


def test_detected_column_counts_match_layout(spark, medium_data, labels):
    expected_cols = defaultdict(lambda: 9, quentor=8, novata=7)
    detected_df = layouts.detect_table_areas(spark, medium_data).filter("page = 1")
    max_cols_by_doc = dict(detected_df.groupBy("doc_id").max("n_cols").collect())
    hits = [
        max_cols_by_doc.get(row["doc_id"]) == expected_cols[row["layout"]]
        for row in labels
    ]
    assert sum(hits) >= 0.85 * len(hits)


def test_detected_table_cells_are_extracted_without_a_rule(spark, make_data):
    texts = [
        (50, 600, "a"),
        (150, 600, " b"),
        (150, 590, "wrapped"),
        (50, 580, "1"),
        (150, 580, "2"),
        (5, 9, "end"),
    ]
    fragments = [
        (1, 1, seq, x, x + 20, y, text)
        for seq, (x, y, text) in enumerate([*texts, (50, 590, None)])
    ]
    cells = layouts.detected_table_cells(
        spark, make_data(text_fragments=fragments * 2)
    ).orderBy("row_idx", "col_idx")
    assert [cell.value for cell in cells.collect()] == [
        "a",
        "b",
        "",
        "wrapped",
        "1",
        "2",
    ]


def test_drafted_rules_match_manual_rules_on_held_out_documents(
    spark, medium_data, labels, make_data
):
    drafted_rules = [
        row.asDict() for row in layouts.draft_rules(spark, medium_data).collect()
    ]
    assert {rule["rule_key"] for rule in drafted_rules} == {
        row["layout"] for row in labels
    }
    manual_rules = [
        rule | {"strip_text": None}
        for rule in read_rows(medium_data, "extraction_rules")
    ]
    held_out = [
        {"doc_id": row["doc_id"], "rule_key": row["layout"]}
        for row in labels
        if row["fold"] == "test"
    ]

    def extract_cells(rules: list[dict]) -> Counter:
        fragments = read_rows(medium_data, "text_fragments")
        data_dir = make_data(
            bucket_objects=held_out, text_fragments=fragments, extraction_rules=rules
        )
        return to_multiset(
            tables.grid_cells(spark, data_dir)
            .filter("value != ''")
            .drop("area_idx", "row_idx")
        )

    expected = extract_cells(manual_rules)
    actual = extract_cells(drafted_rules)
    assert (expected & actual).total() >= 0.93 * (expected | actual).total()


@pytest.mark.parametrize("n_counters", [1, 64, N_COUNTERS])
def test_recurring_texts_are_exact_despite_hash_collisions(
    spark, make_data, n_counters
):
    pages_by_text = {
        " Total\u00a0": range(10),
        "Rare": range(9),
        "Stamp": [0] * 50,
        " ": range(90),
        None: range(100),
    }
    occurrences = [
        (page, text) for text, pages in pages_by_text.items() for page in pages
    ]
    occurrences += [(page, f"{page},00") for page in range(80)]
    fragments = [
        (1, page, seq, 0, 10, 45, text) for seq, (page, text) in enumerate(occurrences)
    ]
    actual = recurring_texts(
        Inputs(spark, make_data(text_fragments=fragments))["text_fragments"],
        0.1,
        20,
        n_counters,
    )
    assert_same(actual, [("Total", 2, 10)])
