from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from docgrid.sinks.warehouse import Warehouse
from docgrid.storage import stage
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
    words,
)
from tests.support import assert_same

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_processes_previous_stage_output(spark):
    rng = Random(1)
    clean_rows = [
        (i, prose(rng, 90, lang), lang, f"s{i % 3}")
        for i, lang in enumerate(["aa", "bb"] * 20)
    ]
    bad_row_by_stage = {
        "quality_rules": (100, "buy now " * 50, "aa", "s0"),
        "language_id": (101, " ".join(map(str, range(1000, 1080))), "aa", "s0"),
        "simhash_near_dedup": (102, clean_rows[0][1].upper(), "aa", "s1"),
    }
    docs = documents(
        spark,
        [(*row, len(row[1])) for row in [*clean_rows, *bad_row_by_stage.values()]],
    )
    for name, (doc_id, *_) in bad_row_by_stage.items():
        input_rows, docs = docs.collect(), stage(STAGES[name](spark, docs, ""))
        assert sorted(docs.collect()) == sorted(
            row for row in input_rows if row.doc_id != doc_id
        )
    mixed = stage(STAGES["mix_sources"](spark, docs, ""))
    assert mixed.dtypes == docs.dtypes and all(
        row.n_chars == len(row.text) for row in mixed.collect()
    )
    assert sum(len(words(row.text)) for row in mixed.collect()) == 1.5 * 40 * 90
    pieces = STAGES["packing"](spark, mixed, "").collect()
    assert Counter(piece.doc_id for piece in pieces) == Counter(
        row.doc_id for row in mixed.collect()
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_cases_and_preserves_extra_columns(spark, name):
    rows = [
        (*row, "aa" if index % 3 else None)
        for index, row in enumerate(make_edge_case_rows())
    ]
    docs = with_clashing_columns(documents(spark, rows))
    result = stage(STAGES[name](spark, docs, "")).toArrow()
    assert result.num_rows > 0
    if name != "packing":
        assert result.column_names == docs.columns
        assert {
            value for column in result.columns[5:] for value in column.to_pylist()
        } == {"mine"}


def test_language_filter_keeps_texts_with_letters_when_unlabelled(spark):
    filtered = STAGES["language_id"](
        spark, documents(spark, [(1, "words"), (2, "123"), (3, None)]), ""
    )
    assert [row.doc_id for row in filtered.collect()] == [1]


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_failed_run_resumes_after_completed_stages(
    spark, small_data, output, monkeypatch, capsys
):
    started_stages = []

    def instrument_stage(name: str):
        def run_stage(*args):
            started_stages.append(name)
            df = STAGES[name](*args)
            is_first_mix = name == "mix_sources" and started_stages.count(name) == 1
            return (
                df.filter("assert_true(doc_id % 2 = 0, 'planned stop') IS NULL")
                if is_first_mix
                else df
            )

        return name, run_stage

    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(instrument_stage, STAGES)))
    with pytest.raises(Exception, match="planned stop"):
        corpus_pipeline.run(spark, small_data, output)
    corpus_pipeline.main([small_data, output])
    pieces = corpus_pipeline.run(spark, small_data, output)
    sequences = Warehouse(spark, output).read("sequences")
    assert Counter(started_stages) == Counter([*STAGES, "mix_sources"])
    assert_same(
        sequences.select("sequence_id", "n_tokens"),
        pieces.groupBy("sequence_id").sum("length"),
    )
    assert (
        f"packing: {pieces.count()} rows" in capsys.readouterr().out
        and not pieces.isEmpty()
    )
