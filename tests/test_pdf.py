"""Tests for PDF decoding and folder ingestion. The passwords and corrupt files are synthetic test data."""

import codecs
import re
import time
import zlib
from datetime import datetime
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from docgrid.pipeline import ROW_COUNTS, Collection
from docgrid.plans import files
from docgrid.sinks.warehouse import Warehouse
from docgrid.sources import pdf_streams
from docgrid.sources.folder import DropFolder
from docgrid.sources.tables import Inputs
from docgrid.streaming.folder import (
    _log_arrivals,
    processed_files,
    start_folder_watch,
    stream_pdf_folder,
)
from docgrid.streaming.runner import await_queries
from docgrid.streaming.service import ExtractionConfig, ingest_bucket_files
from tests.pdf_writer import FONT_SIZE, write_pdf
from tests.support import (
    assert_same,
    to_multiset,
    run_reference_query,
    max_partition_fraction,
    read_rows,
    write_tables,
)

NOW = datetime(2024, 12, 2)
PAGES = [
    [
        (10, 700, " Posição (€) "),
        (90, 698, "a\\051\\"),
        (-5.5, 695.5, "x) Tj ET\nendstream /Encrypt"),
        (9, 695.5, ""),
    ],
    [],
    [(1, 2, "long " * 20_000)],
]
EXPECTED_TEXTS = [
    " Posição (€)  a\\051\\\nx) Tj ET\nendstream /Encrypt ",
    "",
    "long " * 20_000,
]
NOTE_PDF = write_pdf(
    [
        [
            (60, 640, "C/V"),
            (90, 640, "Valor"),
            (60, 628, "C"),
            (90, 628, "1"),
            (60, 330, "Posição Ajuste"),
        ]
    ]
)
UNSUPPORTED_OPERATORS = [
    b"BT /F1 9 Tf 1 2 TD (a) Tj ET",
    b"BT /F1 9 Tf 1 0 0 1 1 2 Tm (a) Tj ET",
    b"BT /F1 9 Tf 1 2 Td [(a) 5 (b)] TJ ET",
    b"BT /F1 9 Tf 1 2 Td <61> Tj ET",
    b"BT /F1 9 Tf 1 2 Td (a) Tj 0 -9 Td (b) Tj ET",
    b"BT /F1 9 Tf 1 2 Td (a) ' ET",
]


def make_file_rows(*contents: bytes) -> list[tuple]:
    return [(i, f"{i}.pdf", NOW, None, content) for i, content in enumerate(contents)]


def test_rc4_matches_published_test_vector():
    assert pdf_streams.rc4(b"Key", b"Plaintext").hex() == "bbf316e8d940af0ad3"


def test_text_and_positions_round_trip(spark, make_data):
    pdfs = [
        write_pdf(PAGES, compress=compress, octal=octal)
        for compress, octal in product([False, True], repeat=2)
    ]
    data_dir = make_data(pdf_files=make_file_rows(*pdfs))
    expected_pages = [
        (i, page, "ok", text)
        for i in range(4)
        for page, text in enumerate(EXPECTED_TEXTS, 1)
    ]
    expected_fragments = [
        (i, page, seq, x, x + 0.6 * FONT_SIZE * len(text), y, text)
        for i in range(4)
        for page, page_fragments in enumerate(PAGES, 1)
        for seq, (x, y, text) in enumerate(page_fragments)
    ]
    assert_same(files.decode_pages(spark, data_dir), expected_pages)
    assert_same(files.decode_fragments(spark, data_dir), expected_fragments)
    decoded_df = files.decode_general_pdf(spark, data_dir)
    assert_same(decoded_df.drop("error", "pieces"), expected_pages)
    exploded_df = decoded_df.selectExpr(
        "file_id", "page", "posexplode(pieces) as (seq, piece)"
    )
    assert_same(
        exploded_df.select("file_id", "page", "seq", "piece.*"), expected_fragments
    )


def test_undecodable_file_yields_one_status_row_and_no_fragments(spark, make_data):
    compressed_pdf = write_pdf(PAGES, compress=True)
    cases = {
        b"": "empty",
        b"plain text": "unreadable",
        b"%PDF-%%EOF": "unreadable",
        compressed_pdf[:-9]: "unreadable",
        compressed_pdf.replace(b"stream\nx", b"stream\n?", 1): "unreadable",
        compressed_pdf.replace(b"/Kids [", b"/Kids [9"): "unreadable",
        compressed_pdf.replace(
            b"startxref\n", b"startxref\n" + b"9" * 30
        ): "unreadable",
        write_pdf([]): "unreadable",
        write_pdf(PAGES, password="x"): "encrypted",
    }
    data_dir = make_data(pdf_files=make_file_rows(*cases))
    assert_same(
        files.decode_pages(spark, data_dir),
        [(i, 0, status, None) for i, status in enumerate(cases.values())],
    )
    assert files.decode_fragments(spark, data_dir).isEmpty()


def test_single_byte_corruption_does_not_raise():
    pdf = write_pdf([[(1, 2, "a")]], compress=True, password="x")
    for offset, byte in product(range(len(pdf)), b"\x00 9<\n"):
        for page in pdf_streams.extract_page_streams(
            pdf[:offset] + bytes([byte]) + pdf[offset + 1 :], "x"
        )[2]:
            pdf_streams.unpack(*page)


def test_highly_compressed_file_is_fully_decoded(spark, make_data):
    padding = b" " * (9 << 20)
    compressed_pdf = write_pdf([[(1, 2, "a"), padding]] * 3, compress=True)
    assert sum(
        len(stream)
        for stream, *_ in pdf_streams.extract_page_streams(compressed_pdf)[2]
    ) < len(compressed_pdf)
    pages = files.decode_pages(
        spark, make_data(pdf_files=make_file_rows(compressed_pdf))
    )
    assert_same(pages, [(0, page, "ok", "a") for page in (1, 2, 3)])


def test_large_file_pages_are_distributed_across_partitions(spark, make_data):
    data_dir = make_data(
        pdf_files=make_file_rows(
            write_pdf([[(1, 2, str(page))] for page in range(1, 20_001)])
        )
    )
    pages = files.decode_pages(spark, data_dir)
    assert (
        max_partition_fraction(pages) < 0.4
        and pages.filter("text = string(page)").count() == 20_000
    )


def test_unsupported_text_operators_mark_file_unreadable(spark, make_data):
    valid_pdf = write_pdf([[b"BT /F1 9 Tf 1 2 Td (a (b) c) Tj ET", b"0 0 9 9 re f"]])
    data_dir = make_data(
        pdf_files=make_file_rows(
            valid_pdf,
            *(write_pdf([[(1, 2, "a")], [ops]]) for ops in UNSUPPORTED_OPERATORS),
        )
    )
    expected = [
        (i, 0, "unreadable", None) for i in range(1, len(UNSUPPORTED_OPERATORS) + 1)
    ]
    assert_same(
        files.decode_pages(spark, data_dir), [(0, 1, "ok", "a (b) c"), *expected]
    )


def test_stroked_lines_and_rectangles_become_segments(spark, make_data):
    page = [
        b"0.5 w\n1 2 m -3.5 4 l S",
        (1, 2, "x 0 0 m 1 1 l S "),
        b"0 0 9 9 re f\n5 5 -2 .5 re S\n7 7 m 7 7 l S",
    ]
    valid_pdf = write_pdf([[], page], compress=True)
    unreadable_pdf = write_pdf([page, [UNSUPPORTED_OPERATORS[0]]])
    segments = [
        (1, 2, -3.5, 4),
        (5, 5, 3, 5),
        (3, 5, 3, 5.5),
        (3, 5.5, 5, 5.5),
        (5, 5.5, 5, 5),
        (7, 7, 7, 7),
    ]
    actual = files.decode_ruling_lines(
        spark, make_data(ruled_files=make_file_rows(valid_pdf, unreadable_pdf))
    )
    assert_same(
        actual, [(0, 2, seq, *endpoints) for seq, endpoints in enumerate(segments)]
    )


def test_encrypted_files_decrypt_only_with_their_rule_password(spark, make_data):
    encrypted = write_pdf(PAGES[:2], compress=True, password="sésamo")
    passwords = {"padrao": "sésamo", "loud": "SÉSAMO", "none": None}
    rules = [
        {"rule_key": key, "password": password} for key, password in passwords.items()
    ]
    zero_page_pdf = write_pdf([], password="sésamo")
    cases = [
        (None, encrypted),
        ("loud", encrypted),
        ("none", encrypted),
        ("absent", encrypted),
        (None, zero_page_pdf),
    ]
    rows = [
        (i, f"{i}", NOW, *file)
        for i, file in enumerate([*cases, (None, write_pdf(PAGES))])
    ]
    pages = files.decode_protected_pages(
        spark, make_data(pdf_files=rows, extraction_rules=rules)
    )
    statuses = ["wrong_password", "no_password", "no_password", "unreadable"]
    failed = [(i, 0, status, None) for i, status in enumerate(statuses, 1)]
    assert_same(pages, [(0, 1, "ok", EXPECTED_TEXTS[0]), (0, 2, "ok", ""), *failed])
    assert "samo" not in pages._jdf.queryExecution().toString()


def test_stored_encrypted_files_are_decrypted(spark, medium_data):
    decrypted_pages = (
        files.decode_protected_pages(spark, medium_data)
        .filter("status = 'ok' and text != ''")
        .collect()
    )
    assert decrypted_pages and all("Fictícia" in page.text for page in decrypted_pages)


def test_custom_decoder_is_used_and_exceptions_become_error_rows(spark, make_data):
    def split_pages(data: bytes):
        return [[(0, 1, 0, page)] for page in data.decode().split("\f")]

    pages = files.decode_general_pdf(
        spark,
        make_data(pdf_files=make_file_rows(b"a\fb", b"\xff")),
        decoder=split_pages,
    )
    expected = [
        (0, 1, "ok", "a", None),
        (0, 2, "ok", "b", None),
        (1, 0, "unreadable", None, "UnicodeDecodeError"),
    ]
    assert_same(
        pages.selectExpr("file_id", "page", "status", "text", "left(error, 18)"),
        expected,
    )


def unescape(literal: bytes) -> str:
    octal = re.sub(rb"\\([()\\])", lambda match: b"\\%03o" % match[1][0], literal)
    return codecs.escape_decode(octal)[0].decode("cp1252")


def parse_stroked_segments(content: bytes) -> list[tuple]:
    segments = []
    for tokens in (
        line.split() for line in content.splitlines() if line.endswith(b" S")
    ):
        x, y, a, b = (float(token) for token in tokens if not token.isalpha())
        vertices = (
            [(x, y), (a, b)]
            if b"l" in tokens
            else [(x, y), (x + a, y), (x + a, y + b), (x, y + b), (x, y)]
        )
        segments += [(*start, *end) for start, end in zip(vertices, vertices[1:])]
    return segments


def read_by_scanning(data: bytes) -> tuple[str, list]:
    """Reference decoder for the stored PDFs that ignores the cross-reference table and stream lengths."""
    if not re.fullmatch(rb"(?s)%PDF-.*%%EOF[\r\n]*", data):
        return "unreadable" if data else "empty", []
    if b"/Encrypt" in data:
        return "encrypted", []
    objects = dict(re.findall(rb"(?s)(\d+) 0 obj\n(.*?)\nendobj", data))
    pages = []
    for page_ref in re.search(rb"/Kids \[(.*?)\]", data)[1].split()[::3]:
        header, content = objects[
            re.search(rb"/Contents (\d+)", objects[page_ref])[1]
        ].split(b"stream\n", 1)
        try:
            content = zlib.decompress(content) if b"Flate" in header else content
        except zlib.error:
            return "unreadable", []
        text_ops = re.findall(
            rb"BT /F1 (\S+) Tf (\S+) (\S+) Td \((.*)\) Tj ET", content
        )
        pages.append(
            (
                [
                    (*map(float, numbers), unescape(literal))
                    for *numbers, literal in text_ops
                ],
                parse_stroked_segments(content),
            )
        )
    return "ok", pages


def make_bucket_tables(
    stored_files: list[dict], rules: list[dict], folder: Path
) -> tuple[str, dict[int, str]]:
    """Build bucket tables with the reference decoder and return their directory and each file's decode status."""
    objects = []
    texts = []
    fragments = []
    lines = []
    statuses = {}
    for file in stored_files:
        doc_id = file["file_id"]
        statuses[doc_id], pages = read_by_scanning(file["content"])
        objects.append(
            (
                doc_id,
                file["file_name"],
                len(file["content"]),
                NOW,
                None,
                file["rule_key"],
            )
        )
        for page, (text_ops, segments) in enumerate(pages, 1):
            separators = [""] + [
                "\n" if abs(a[2] - b[2]) > 2 else " "
                for a, b in zip(text_ops, text_ops[1:])
            ]
            texts.append(
                (
                    doc_id,
                    page,
                    "".join(sep + op[3] for sep, op in zip(separators, text_ops)),
                )
            )
            lines += [
                (doc_id, page, seq, *endpoints)
                for seq, endpoints in enumerate(segments)
            ]
            for seq, (font_size, x, y, text) in enumerate(text_ops):
                fragments.append(
                    (doc_id, page, seq, x, x + 0.6 * font_size * len(text), y, text)
                )
    decoded = {"page_texts": texts, "text_fragments": fragments, "ruling_lines": lines}
    return (
        write_tables(folder, bucket_objects=objects, extraction_rules=rules, **decoded),
        statuses,
    )


@pytest.fixture(scope="module")
def files_as_bucket(medium_data, tmp_path_factory) -> tuple[str, dict[int, str]]:
    tables = (
        read_rows(medium_data, name) for name in ("pdf_files", "extraction_rules")
    )
    return make_bucket_tables(*tables, tmp_path_factory.mktemp("decoded"))


def test_queue_ingestion_of_ruled_files_matches_predecoded_tables(
    spark, medium_data, tmp_path
):
    uploads = sorted(
        read_rows(medium_data, "ruled_files"),
        key=lambda file: (file["modified_at"], file["file_id"]),
    )
    decoded_dir, statuses = make_bucket_tables(
        uploads, read_rows(medium_data, "ruled_rules"), tmp_path
    )
    assert_same(
        files.decode_ruling_lines(spark, medium_data),
        Inputs(spark, decoded_dir)["ruling_lines"],
    )

    reports = Collection.of_bucket(spark, decoded_dir, lattice=True).reports()
    results = {
        row[0]: row
        for row in reports.select("doc_id", "outcome", *ROW_COUNTS).collect()
    }
    expected_by_key = {None: (None, None, "bad_message", 0, 0, 0)}
    for file in uploads:
        expected_by_key[file["file_name"]] = (
            file["file_id"],
            statuses[file["file_id"]],
            *results[file["file_id"]][1:],
        )
    keys = to_multiset(
        run_reference_query(medium_data, "parse_notifications").select(
            ["receipt_handle", "object_key"]
        )
    )
    expected = [
        (handle, key, *expected_by_key.get(key, (None, None, "missing", 0, 0, 0)))
        for handle, key in keys
    ]
    assert sum(row[-2] > 0 for row in expected) > 50
    assert_same(ingest_bucket_files(spark, medium_data), expected)


def test_decoded_files_match_reference_decoder(spark, medium_data, files_as_bucket):
    expected_tables = Inputs(spark, files_as_bucket[0])
    statuses = files_as_bucket[1]
    pages = files.decode_pages(spark, medium_data)
    assert_same(pages.select("file_id", "status").distinct(), list(statuses.items()))
    assert_same(
        pages.filter("status = 'ok'").drop("status"), expected_tables["page_texts"]
    )
    assert_same(
        files.decode_fragments(spark, medium_data), expected_tables["text_fragments"]
    )


def test_folder_stream_reports_all_files_and_clears_successful_ones(
    spark, medium_data, files_as_bucket
):
    decoded_dir, statuses = files_as_bucket
    expected = [
        (
            doc_id,
            statuses[doc_id],
            outcome,
            text_rows,
            main_rows + small_rows,
            outcome == "ok",
        )
        for doc_id, outcome, _, text_rows, main_rows, small_rows in to_multiset(
            run_reference_query(decoded_dir, "document_rows")
        )
    ]
    assert_same(stream_pdf_folder(spark, medium_data), expected)


def test_folder_scan_handles_hidden_files_and_special_characters(
    spark, small_data, tmp_path
):
    names = ["7--ação.PDF", "_nota.pdf", ".nota.pdf", "_sub/a:b [1].pdf"]
    (tmp_path / "_sub").mkdir()
    for name in [*names, ".nota.pdf.part", "nota.txt"]:
        (tmp_path / name).write_bytes(NOTE_PDF)
    scanned_df = files.scan_documents(spark, small_data, folder=str(tmp_path))
    assert_same(
        scanned_df.select("file_name", "kind"), [(name, "pdf") for name in names]
    )


def test_folder_watch_ingests_every_upload_and_leaves_unreadable_files(
    spark, small_data, tmp_path, output
):
    drop_dir = tmp_path / "drop"
    warehouse = Warehouse(spark, output)
    drop_dir.mkdir()

    def upload(value: bytes, *names: str) -> None:
        (tmp_path / "in").mkdir()
        for name in names:
            (tmp_path / "in" / name).write_bytes(
                NOTE_PDF.replace(b"(1)", b"(%s)" % value)
            )
        (tmp_path / "in").rename(drop_dir / "in")

    def wait_until_archived() -> None:
        deadline = time.monotonic() + 300
        while any((drop_dir / "in").iterdir()):
            assert time.monotonic() < deadline and not any(
                query.awaitTermination(0.1) for query in queries
            )

    (drop_dir / "other.pdf").write_bytes(write_pdf([UNSUPPORTED_OPERATORS[:1]]))
    upload(b"1", "_nota.pdf", "7--nota.pdf")
    config = ExtractionConfig(Inputs(spark, small_data))
    queries = start_folder_watch(
        DropFolder(spark, str(drop_dir)), config, warehouse, poll_seconds=3
    )
    try:
        wait_until_archived()
        upload(b"2", "_nota.pdf", "7--nota.pdf")
        wait_until_archived()
    finally:
        for query in queries:
            query.stop()
    values = (
        warehouse.pdf_text.read()
        .filter("name = 'Valor'")
        .selectExpr("doc_id = 7", "value")
    )
    assert_same(values, [(False, "1"), (False, "2"), (True, "2")])
    failed = (
        processed_files(warehouse)
        .read()
        .filter("outcome != 'ok'")
        .select("path", "decode_status")
    )
    assert_same(failed, [("other.pdf", "unreadable")])
    assert (drop_dir / "other.pdf").exists()


def test_folder_watch_loads_files_exactly_once_across_restarts(
    spark, small_data, tmp_path, output, monkeypatch
):
    drop_dir = tmp_path / "drop box"
    warehouse = Warehouse(spark, output)
    (drop_dir / "sub").mkdir(parents=True)
    (drop_dir / "sub" / "ação 100%+(1).pdf").write_bytes(NOTE_PDF)
    (drop_dir / "cut.pdf").write_bytes(NOTE_PDF[:50])

    def run_watch():
        config = ExtractionConfig(Inputs(spark, small_data))
        await_queries(
            *start_folder_watch(
                DropFolder(spark, str(drop_dir)), config, warehouse, poll_seconds=None
            )
        )

    def archive_then_fail(folder, processed, original_archive=DropFolder.archive):
        assert warehouse.pdf_text.read().count() == 2
        original_archive(folder, processed)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="InterruptedError"
    ):
        patch.setattr(DropFolder, "archive", archive_then_fail)
        run_watch()
    (drop_dir / "empty.pdf").write_bytes(b"")
    run_watch()

    expected = [
        ("sub/ação 100%+(1).pdf", "ok"),
        ("cut.pdf", "unreadable"),
        ("empty.pdf", "empty"),
    ]
    assert_same(
        processed_files(warehouse).read().select("path", "decode_status"), expected
    )
    assert warehouse.pdf_text.read().count() == 2
    assert {path.name for path in drop_dir.rglob("*.pdf")} == {"cut.pdf", "empty.pdf"}
    assert [
        path.read_bytes() for path in Path(f"{drop_dir}-archive").rglob("*.pdf")
    ] == [NOTE_PDF]


def test_arrival_log_fills_batches_regardless_of_partitioning(spark, tmp_path):
    session = spark.newSession()
    drop_dir = tmp_path / "drop"
    log_dir = tmp_path / "log"
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    drop_dir.mkdir()
    log_dir.mkdir()
    names = [f"{i:03d}.pdf" for i in range(200)]
    for name in names:
        (drop_dir / name).write_bytes(NOTE_PDF)
    for _ in range(2):
        _log_arrivals(DropFolder(session, str(drop_dir)), str(log_dir), batch_limit=70)
    batches = sorted(
        pq.read_table(file)["path"].to_pylist() for file in log_dir.glob("*.parquet")
    )
    assert batches == [names[:70], names[70:140], names[140:]]
