import json
import shutil
from datetime import date, datetime

from docgrid.cli import build_parser, main
from docgrid.sinks.warehouse import Warehouse
from tests.pdf_writer import write_pdf
from tests.support import assert_same, run_reference_query, write_rows


def test_job_accepts_options_and_saves_result(spark, make_data, output):
    data_dir = make_data(page_texts=[(1, 1, "x [a\nb\n] y")])
    main(
        [
            "extract_section",
            "--input",
            data_dir,
            "--markers",
            "[",
            "]",
            "--save",
            output,
        ]
    )
    assert_same(spark.read.parquet(output), [(1, "ok", "[a\nb")])


def test_sql_statement_binds_named_parameters(spark, small_data, capsys):
    main(
        [
            "query_stored_tables",
            "--input",
            small_data,
            "--statement",
            "select :word as w",
            "--values",
            "word=a=b",
        ]
    )
    assert "a=b" in capsys.readouterr().out


def test_service_drains_source(spark, small_data, tmp_path, output):
    (tmp_path / "feed").mkdir()
    shutil.copy(f"{small_data}/queue_messages.parquet", tmp_path / "feed")
    main(
        [
            "serve",
            str(tmp_path / "feed"),
            "--input",
            small_data,
            "--output",
            output,
            "--drain",
        ]
    )
    assert_same(
        Warehouse(spark, output).deliveries.read(),
        run_reference_query(small_data, "ingest_queue_batch"),
    )


def test_service_ingests_s3_event_files_into_wide_tables_using_selected_rules(
    spark, make_data, tmp_path, output
):
    text_fragments = [
        (32, 63, "C/V"),
        (62, 63, "Valor"),
        (32, 43, "C"),
        (62, 43, "9"),
        (0, 0, "Posição Ajuste"),
    ]
    pdf_bytes = write_pdf(
        [
            [
                *text_fragments,
                *(b"%d %d 30 20 re S" % (x, y) for x in (0, 30, 60) for y in (40, 60)),
            ]
        ]
    )
    (tmp_path / "bucket" / "sub").mkdir(parents=True)
    for name in (
        "bucket/sub/ação (1).pdf",
        "bucket/own.pdf",
        "bucket/unannounced.pdf",
        "outside.pdf",
    ):
        (tmp_path / name).write_bytes(pdf_bytes)
    # The object keys that match no file or resolve outside the bucket are synthetic test cases.
    keys = [
        "sub/a%C3%A7%C3%A3o+(1).pdf",
        "own.pdf",
        "own.pdf",
        "../outside.pdf",
        "sub",
        "own.pdf/x",
        "x" * 300,
    ]
    bodies = [
        json.dumps({"Records": [{"s3": {"object": {"key": key}}}]}) for key in keys
    ]
    (tmp_path / "feed").mkdir()
    deliveries = [
        {"receipt_handle": str(i), "body": body} for i, body in enumerate(bodies)
    ]
    write_rows(tmp_path / "feed" / "1.parquet", "queue_messages", deliveries)
    write_rows(
        tmp_path / "own.parquet",
        "pdf_files",
        [{"file_name": "own.pdf", "rule_key": "b"}],
    )
    rules = [
        {
            "rule_key": key,
            "name": key,
            "flavor": "lattice",
            "pages": "9",
            "main_pages": "1",
        }
        for key in "ab"
    ]
    command = [
        *(
            "serve",
            str(tmp_path / "feed"),
            "--output",
            output,
            "--run-date",
            "2025-01-02",
            "--drain",
        ),
        *(
            "--bucket",
            str(tmp_path / "bucket"),
            "--rule",
            "a",
            "--file-rules",
            str(tmp_path / "own.parquet"),
        ),
        *("--lattice", "--wide"),
    ]
    warehouse = Warehouse(spark, output)
    main([*command, "--input", make_data(extraction_rules=rules[:1])])
    assert_same(
        warehouse.deliveries.read().select("outcome"),
        [("ok",)] + [("partial",)] * 2 + [("missing",)] * 4,
    )
    main([*command, "--input", make_data(extraction_rules=rules), "--retry-quarantine"])
    assert_same(
        warehouse.quarantined_deliveries.read().select("reason"), [("missing",)] * 4
    )
    assert_same(
        warehouse.read("wide/pdf_text").select("C/V", "Valor", "`Vcto.`"),
        [("C", "9", None)] * 2,
    )
    for key in "ab":
        assert_same(
            warehouse.read(f"wide/fatura_{key}").drop("doc_id"),
            [(0, "C", "9", datetime(2025, 1, 2))],
        )


def test_decoder_option_resolves_import_path():
    options = ["--input", "in", "--decoder", "json:loads"]
    assert build_parser().parse_args(["load_pdf_text", *options]).decoder is json.loads


def test_compaction_preserves_rows_and_partitioning(spark, output):
    table = Warehouse(spark, output).table(
        "t", "k int, part string, v int", ("k",), ("part",)
    )
    table.append(spark.sql("values (1, 'a', 1), (2, 'b', 2) as t(k, part, v)"))
    table.replace(spark.sql("values (2, 'c', 3) as t(k, part, v)"))
    main(["compact", table.path])
    assert all("-full/part=" in file for file in table.read().inputFiles())
    assert_same(table.read(), [(1, "a", 1), (2, "c", 3)])


def test_defaults():
    serve_args = build_parser().parse_args(
        ["serve", "feed", "--input", "in", "--output", "out"]
    )
    assert (serve_args.poll_seconds, serve_args.batch_limit) == (20, 10)
    assert (
        date.today()
        - build_parser().parse_args(["ingest_queue_batch", "--input", "in"]).run_date
    ).days <= 1
