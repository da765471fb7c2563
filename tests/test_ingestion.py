from datetime import date

import pytest

from docgrid.plans import ingest, queue
from docgrid.sinks.table import Table
from docgrid.sinks.warehouse import Warehouse
from docgrid.streaming.service import count_stored_rows
from tests.support import (
    assert_same,
    to_multiset,
    run_reference_query,
    read_rows,
    settings,
)


def stored_doc_ids(warehouse: Warehouse) -> set[int]:
    return {row.doc_id for row in count_stored_rows(warehouse).collect()}


def test_ingestion_is_idempotent_after_failure_at_each_write(
    spark, awkward_data, output, monkeypatch
):
    warehouse = Warehouse(spark, output)
    original_write = Table._write
    for name in ("targets", "loaded_documents", "deliveries"):

        def failing_write(table, *args, name=name):
            if table.path.endswith(f"/{name}"):
                raise InterruptedError
            return original_write(table, *args)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Table, "_write", failing_write)
            ingest.ingest_queue_batch(spark, awkward_data, output=output)
        assert not warehouse.deliveries.exists()

    ledger = run_reference_query(awkward_data, "ingest_queue_batch")
    for _ in range(2):
        assert_same(
            ingest.ingest_queue_batch(spark, awkward_data, output=output), ledger
        )
    assert_same(
        count_stored_rows(warehouse),
        run_reference_query(awkward_data, "ingest_after_restart"),
    )
    body_by_handle = {
        row["receipt_handle"]: row["body"]
        for row in read_rows(awkward_data, "queue_messages")
    }
    failed_handles = [
        row["receipt_handle"] for row in ledger.to_pylist() if row["outcome"] != "ok"
    ]
    failed = [(handle, body_by_handle[handle]) for handle in failed_handles]
    assert_same(
        warehouse.quarantined_deliveries.read()
        .where("reason != ''")
        .select("receipt_handle", "body"),
        failed,
    )


def test_quarantine_retry_loads_late_arriving_documents(
    spark, small_data, make_data, output
):
    base_tables = {
        name: read_rows(small_data, name)
        for name in ("queue_messages", "bucket_objects")
    }
    partial_data = make_data(
        page_texts=[
            row for row in read_rows(small_data, "page_texts") if row["doc_id"] % 2
        ],
        text_fragments=[
            row
            for row in read_rows(small_data, "text_fragments")
            if row["doc_id"] % 2 or row["seq"] < 40
        ],
        extraction_rules=[
            rule
            for rule in read_rows(small_data, "extraction_rules")
            if rule["rule_key"] == "padrao"
        ],
        **base_tables,
    )
    warehouse = Warehouse(spark, output)
    expected = run_reference_query(small_data, "ingest_queue_batch").to_pylist()
    first_run_df = ingest.ingest_queue_batch(spark, partial_data, output=output)
    succeeded_ids = [
        row.doc_id for row in first_run_df.where("outcome = 'ok'").collect()
    ]
    assert 0 < len(succeeded_ids) < sum(row["outcome"] == "ok" for row in expected) / 2
    for _ in range(2):
        failed = ingest.retry_quarantine(
            spark, small_data, output=output, run_date=date(2025, 1, 2)
        )
        assert_same(
            failed.select("message_id"),
            [(row["message_id"],) for row in expected if row["outcome"] != "ok"],
        )
        assert_same(
            count_stored_rows(warehouse),
            run_reference_query(small_data, "ingest_after_restart"),
        )
    outcomes = {
        (row["doc_id"], row["outcome"]) for row in expected if row["doc_id"] is not None
    }
    assert_same(
        warehouse.loaded_documents.read().select("doc_id", "outcome"), list(outcomes)
    )
    rewritten_df = warehouse.targets.read().where("year(insertion_date) = 2025")
    assert (
        not rewritten_df.isEmpty()
        and rewritten_df.where(rewritten_df.doc_id.isin(succeeded_ids)).isEmpty()
    )


def test_ingestion_cleans_up_staged_tables(spark, small_data, output, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path / "scratch")}):
            ingest.ingest_queue_batch(spark, small_data, output=output)
    assert not any((tmp_path / "scratch").iterdir())


def test_pending_messages_are_processed_once_and_acknowledged(
    spark, awkward_data, output
):
    pending = ingest.ingest_pending(spark, awkward_data, output=output).collect()
    assert stored_doc_ids(Warehouse(spark, output)) == {
        row.doc_id for row in pending if row.n_rows
    }
    acks_before = to_multiset(read_rows(awkward_data, "queue_acks"))
    acks_after = to_multiset(Warehouse(spark, output).read("queue_acks"))
    assert acks_before <= acks_after and (acks_after - acks_before).total() == len(
        pending
    )
    assert ingest.ingest_pending(spark, awkward_data, output=output).isEmpty()


def test_clean_source_splits_objects_into_deletable_and_remaining(
    spark, small_data, output
):
    decisions = ingest.clean_source(spark, small_data, output=output).collect()
    keys_to_delete = {row.object_key for row in decisions if row.action == "delete"}
    assert {
        row.object_key
        for row in Warehouse(spark, output).read("keys_to_delete").collect()
    } == keys_to_delete
    remaining = [
        row
        for row in read_rows(small_data, "bucket_objects")
        if row["object_key"] not in keys_to_delete
    ]
    assert_same(Warehouse(spark, output).read("remaining_objects"), remaining)


def test_bodies_without_an_object_key_are_quarantined(spark, awkward_data, output):
    parsed_df = queue.parse_notifications(spark, awkward_data, output=output)
    quarantined_df = (
        Warehouse(spark, output).read("quarantined_bodies").where("body is not null")
    )
    columns = ["receipt_handle", "status"]
    assert_same(
        quarantined_df.select(columns),
        parsed_df.where("status != 'ok'").select(columns),
    )


def test_json_parsing_is_strict_and_keeps_last_duplicate_key(spark, make_data):
    def make_body(members: str) -> str:
        return '{"Records": [{"s3": {"object": {' + members + "}}}]}"

    # The malformed message bodies are synthetic test data.
    cases = {
        make_body('"key": "a", "key": "b"'): ("ok", "b"),
        "\n " + make_body('"key": "\\u00e7"') + "\n": ("ok", "ç"),
        make_body('"Key": "a"'): ("no_key", None),
        make_body('"key": "a", "size": NaN'): ("bad_json", None),
        make_body('"key": "a", "eTag": 01'): ("bad_json", None),
        make_body('"key": "a", "eTag": "\t"'): ("bad_json", None),
        make_body('"key": "a",'): ("bad_json", None),
        " ": ("bad_json", None),
        make_body('"key": "a"').replace("]", ', 5, {"x": 1, "x": 2}]'): ("ok", "a"),
        make_body('"key": "$\\"", "size": {"x": 1, "x": 2}'): ("ok", '$"'),
        make_body('"key": 5').replace("]", ", 5]"): ("no_key", None),
        '{"Records": [{"s3": "{\\"object\\": {\\"key\\": \\"a\\"}}"}]}': (
            "no_key",
            None,
        ),
    }
    data_dir = make_data(
        queue_messages=[{"receipt_handle": body, "body": body} for body in cases]
    )
    parsed = queue.parse_notifications(spark, data_dir).collect()
    assert {row.receipt_handle: (row.status, row.object_key) for row in parsed} == cases
    first_records_df = (
        queue.explode_notifications(spark, data_dir)
        .where("record_idx = 0")
        .select("receipt_handle", "object_key")
    )
    assert_same(
        first_records_df,
        [(body, key) for body, (status, key) in cases.items() if status != "bad_json"],
    )


@pytest.mark.parametrize("dataset", ["medium_data", "awkward_data"])
def test_approx_latency_percentiles_are_observed_values_within_rank_tolerance(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    messages = (
        run_reference_query(data_dir, "message_ledger")
        .to_pandas()
        .dropna(subset="first_acked_at")
    )
    latencies = (
        (messages.first_acked_at - messages.sent_at)
        .dt.total_seconds()
        .clip(lower=0)
        .round(6)
    )
    by_day = dict(list(latencies.groupby(messages.sent_at.dt.date)))
    estimates = queue.approx_latency_percentiles(spark, data_dir).collect()
    assert {row.sent_day: row.n_messages for row in estimates} == {
        day: len(values) for day, values in by_day.items()
    }
    for row in estimates:
        values = by_day[row.sent_day]
        for quantile, estimate in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            assert estimate in values.values
            assert (
                (values < estimate).mean() - 0.01
                <= quantile
                <= (values <= estimate).mean() + 0.01
            )
