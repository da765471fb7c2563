import re
from collections import defaultdict

import pandas as pd
import pytest

from docgrid.operators.chunks import text_chunks
from docgrid.operators.sections import SectionMarkers
from docgrid.plans import text
from docgrid.sinks.warehouse import Warehouse
from docgrid.sources.tables import Inputs
from tests.support import assert_same, read_rows

END = "\nPosição Ajuste"


def joined_texts(data_dir: str) -> dict[int, str]:
    texts = defaultdict(str)
    pages = {
        (row["doc_id"], row["page"], row["text"] or "")
        for row in read_rows(data_dir, "page_texts")
    }
    for doc_id, _, page_text in sorted(pages):
        texts[doc_id] += page_text
    return texts


def test_chunks_reconstruct_text_and_split_only_before_newlines(spark, awkward_data):
    reconstructed = {}
    for chunk in (
        text_chunks(Inputs(spark, awkward_data)["page_texts"])
        .orderBy("chunk")
        .collect()
    ):
        assert not (
            reconstructed.get(chunk.doc_id) and chunk.text
        ) or chunk.text.startswith("\n")
        reconstructed[chunk.doc_id] = reconstructed.get(chunk.doc_id, "") + chunk.text
    assert reconstructed == joined_texts(awkward_data)


def test_loaded_sections_match_pandas_reference(spark, awkward_data):
    expected = []
    for doc_id, full_text in joined_texts(awkward_data).items():
        section, end_marker, _ = full_text[max(full_text.find("C/V"), 0) :].partition(
            END
        )
        if not (end_marker and section.startswith("C/V")):
            continue
        column_names, *rows = (line.split() for line in section.split("\n") if line)
        try:
            pandas_df = pd.DataFrame(rows, columns=column_names)
        except ValueError:
            continue
        for row_no, row in enumerate(pandas_df.values):
            expected += [
                (doc_id, row_no, i, column_names[i], value)
                for i, value in enumerate(row)
            ]
    assert_same(text.load_text_table(spark, awkward_data), expected)


@pytest.mark.parametrize(
    "markers",
    [
        SectionMarkers("Preço", "C"),
        SectionMarkers("Nr.", "Posição"),
        SectionMarkers(start="Ajuste"),
    ],
)
def test_custom_markers_are_matched_literally(spark, awkward_data, markers):
    pattern = re.compile(
        f"({re.escape(markers.start)}.*?){re.escape(markers.closing)}", re.DOTALL
    )
    sections_by_doc = {
        doc_id: pattern.findall(full_text)
        for doc_id, full_text in joined_texts(awkward_data).items()
    }
    assert_same(
        text.extract_section(spark, awkward_data, markers=markers).select(
            "doc_id", "section"
        ),
        [
            (doc_id, sections[0] if sections else None)
            for doc_id, sections in sections_by_doc.items()
        ],
    )
    if markers.start in markers.end:
        with pytest.raises(ValueError, match="inside the end marker"):
            text.extract_all_sections(spark, awkward_data, markers=markers)
        return
    assert_same(
        text.extract_all_sections(spark, awkward_data, markers=markers).select(
            "doc_id", "section_no", "section"
        ),
        [
            (doc_id, i, section)
            for doc_id, sections in sections_by_doc.items()
            for i, section in enumerate(sections)
        ],
    )


@pytest.mark.parametrize("start, end", [("", "x"), ("x", "a\nb")])
def test_rejects_empty_or_multiline_markers(start, end):
    with pytest.raises(ValueError, match="marker"):
        SectionMarkers(start, end)


def test_loads_section_split_into_single_character_blocks(spark, make_data):
    full_text = f"x C/V a\n1 2\n\n3{END}"
    data_dir = make_data(
        page_texts=[
            (1, 1000 * i + 1, character) for i, character in enumerate(full_text)
        ]
    )
    expected = [(0, "C/V", "1"), (0, "a", "2"), (1, "C/V", "3"), (1, "a", None)]
    assert_same(
        text.load_text_table(spark, data_dir).select("row_no", "name", "value"),
        expected,
    )


def test_retry_recovers_fused_pages_and_releases_them_from_quarantine(
    spark, make_data, output
):
    pages = [
        (1, 1, f"C/V a\n1 2{END}"),
        (2, 1, "C/V a\n1 2"),
        (2, 2, f"3 4{END}"),
        (3, 1, f"C/V a\n1 2 3{END}"),
        (4, 1, "no section"),
    ]
    data_dir = make_data(page_texts=pages)
    warehouse = Warehouse(spark, output)
    text.load_text_table(spark, data_dir, output=output)
    assert_same(warehouse.quarantine("sections").read().select("doc_id"), [(2,), (3,)])

    for _ in range(2):
        text.retry_fused_pages(spark, data_dir, output=output)
        assert_same(
            warehouse.pdf_text.read().groupBy("doc_id").count(), [(1, 2), (2, 4)]
        )
        assert_same(
            warehouse.quarantine("sections").read().select("doc_id", "reason"),
            [(3, "width_mismatch")],
        )
