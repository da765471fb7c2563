import csv
from datetime import date, datetime
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from docgrid import storage
from docgrid.plans import stored
from docgrid.sinks.table import COMPACTION_THRESHOLD, live_revisions
from docgrid.sinks.warehouse import Warehouse
from tests.support import assert_same, run_reference_query, read_rows


def values(spark, rows_sql: str):
    return spark.sql(f"select * from values {rows_sql} as t(k, v)")


@pytest.fixture
def table(spark, output):
    return Warehouse(spark, output).table("t", "k int, v string", ("k",))


def test_append_skips_existing_keys_and_replace_overwrites_or_deletes_them(
    spark, table, output
):
    assert table.read().isEmpty()
    table.append(values(spark, "(1, 'a'), (1, 'a'), (2, 'b')"))
    assert_same(table.append(values(spark, "(1, 'again'), (3, 'c')")), [(3, "c")])
    table.replace(values(spark, "(2, 'new')"), keys=values(spark, "(2, ''), (3, '')"))
    assert_same(table.read(), [(1, "a"), (1, "a"), (2, "new")])
    table.append(values(spark, "(3, 'back')"))
    pre_compaction_df = Warehouse(spark, output).read("t")
    table.compact()
    assert_same(table.read(), [(1, "a"), (1, "a"), (2, "new"), (3, "back")])
    assert_same(pre_compaction_df, table.read())


def test_uncommitted_write_leaves_table_unchanged(spark, table):
    table.publish(values(spark, "(1, 'a')"))
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(
            spark.range(4).selectExpr(
                "int(id) as k", "if(id = 3, raise_error('stop'), 'half') as v"
            )
        )
    table.replace(values(spark, "(1, 'unmarked')"))
    success_marker = max(Path(table.path).glob("*/_SUCCESS"))
    success_marker.unlink()
    assert_same(table.read(), [(1, "a")])


def test_compaction_bounds_live_revisions_across_small_writes(spark, table):
    rng, expected = Random(1), {}
    for step in range(24):
        key = rng.randrange(6)
        operation = rng.choice([table.append, table.replace, table.remove])
        operation(values(spark, f"({key}, '{step}')"))
        if operation == table.remove:
            expected.pop(key, None)
        elif operation == table.replace or key not in expected:
            expected[key] = str(step)
        assert len(list(live_revisions(spark, table.path))) < COMPACTION_THRESHOLD
    assert_same(table.read(), list(expected.items()))


def test_compaction_skips_large_revision_and_preserves_deletes(spark, table):
    table.append(
        spark.range(100_000).selectExpr("int(id) as k", "sha(string(id)) as v")
    )
    for key in range(COMPACTION_THRESHOLD - 1):
        table.remove(values(spark, f"({key}, '')"))
    assert [
        folder.rpartition("-")[2] for folder in live_revisions(spark, table.path)
    ] == ["replace", "append"]
    assert table.read().count() == 100_000 - (COMPACTION_THRESHOLD - 1)


def test_temporary_scratch_removes_only_its_own_directory(spark):
    outer_df = storage.stage(spark.range(1))
    with storage.temporary_scratch(spark):
        [scratch_file, *_] = storage.stage(spark.range(1)).inputFiles()
    assert not storage.exists(spark, scratch_file)
    assert outer_df.count() == 1


def test_scratch_path_requires_checkpoint_dir_on_a_cluster():
    def make_cluster_session(conf: dict):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    scratch_path = storage.new_scratch_path(
        make_cluster_session({"spark.checkpoint.dir": "hdfs:/shared/"}), "x"
    )
    assert scratch_path.startswith("hdfs:/shared/docgrid-x")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.new_scratch_path(make_cluster_session({}), "x")


def test_csv_export_round_trips_arbitrary_text(spark, make_data):
    rng, tokens = Random(1), [
        '"',
        "\\",
        ",",
        ";",
        "\n",
        "\r",
        " ",
        "\t",
        "\0",
        "#",
        "\ufeff",
        "ç",
        "😀",
        "null",
    ]

    def make_random_cell() -> str | None:
        return rng.choice([None, "".join(rng.choices(tokens, k=rng.randrange(5)))])

    cells = [[make_random_cell() for _ in range(13)] for _ in range(2000)]
    rows = [
        (i, 0, *row, datetime(2024, 3, 10, 2, 30, 0, i))
        for i, row in enumerate([*cells, ["x" * 100_000] * 13])
    ]
    assert_same(
        stored.export_trades(spark, make_data(stored_trades=rows)).drop("export_month"),
        rows,
    )


def test_reexport_overwrites_only_affected_month_partitions(spark, make_data, output):
    def export(*loads: tuple[int, int]):
        rows = [
            {"load_id": load, "row_no": 0, "insertion_date": datetime(2024, month, 1)}
            for load, month in loads
        ]
        return stored.export_trades(spark, make_data(stored_trades=rows), output=output)

    export((1, 1), (2, 2))
    assert_same(
        export((3, 2)).select("export_month", "load_id"),
        [("2024-01", 1), ("2024-02", 3)],
    )
    export_dir = Path(output, "trades_csv")
    csv_files = [
        export_dir / line
        for line in max(export_dir.glob("_manifests/*.txt")).read_text().splitlines()
    ]
    assert [
        row["load_id"]
        for file in csv_files
        for row in csv.DictReader(file.read_text().splitlines())
    ] == ["1", "3"]


def test_insert_missing_summaries_is_idempotent_and_keeps_existing_rows(
    spark, awkward_data, output
):
    inserted_df = stored.insert_missing_summaries(
        spark, awkward_data, output=output, run_date=date(2025, 1, 2)
    )
    assert {row.insertion_date for row in inserted_df.collect()} == {
        datetime(2025, 1, 2)
    }
    assert stored.insert_missing_summaries(spark, awkward_data, output=output).isEmpty()
    n_existing = len(read_rows(awkward_data, "stored_summaries"))
    assert (
        Warehouse(spark, output).read("summaries").count()
        == n_existing + inserted_df.count()
    )


def test_validation_routes_each_trade_to_exactly_one_table(spark, awkward_data, output):
    stored.validate_trades(spark, awkward_data, output=output)
    clean_df, quarantined_df = (
        Warehouse(spark, output).read(f"{name}_trades")
        for name in ("clean", "quarantined")
    )
    combined_df = clean_df.select("load_id", "row_no").union(
        quarantined_df.select("load_id", "row_no")
    )
    assert_same(
        combined_df,
        run_reference_query(awkward_data, "cast_values").select(["load_id", "row_no"]),
    )
    raw_trades = read_rows(awkward_data, "stored_trades")
    assert all(
        row.asDict() in raw_trades for row in quarantined_df.drop("problems").collect()
    )


def test_query_parameter_binding_prevents_sql_injection(spark, small_data):
    # The SQL injection payload is synthetic test data.
    statement = "select count(*) from stored_trades where nr_nota = :note"
    payload = "x' or 'a' = 'a"
    assert_same(
        stored.query_stored_tables(
            spark, small_data, statement=statement, values={"note": payload}
        ),
        [(0,)],
    )
