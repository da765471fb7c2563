"""Jobs that process decoded page text."""

from pyspark.sql import DataFrame, SparkSession

from docgrid.operators import chunks, notes, outcomes, sections
from docgrid.operators.blocks import page_block
from docgrid.operators.joins import KeySet
from docgrid.operators.sections import SectionMarkers
from docgrid.session import run_concurrently
from docgrid.sinks.warehouse import Warehouse
from docgrid.sources.tables import Inputs
from docgrid.storage import stage, temporary_scratch


def _read_section_parts(
    spark: SparkSession, data_dir: str, markers: SectionMarkers
) -> DataFrame:
    return sections.section_parts(Inputs(spark, data_dir)["page_texts"], markers)


def _load_sections(parts: DataFrame, warehouse: Warehouse) -> None:
    """Append the sections that parse as a table to `pdf_text`, and update the quarantine rows of all input documents."""
    widths = sections.row_widths(parts)
    reports = widths.selectExpr(
        "*", "status as text_status", "string(null) as object_key"
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.pdf_text.append(sections.text_cells(parts)),
        lambda: warehouse.quarantine("sections").replace(
            outcomes.extract_failures(reports, ["text"]), keys=widths
        ),
    )


def page_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, blank and missing pages of each bucket object."""
    inputs = Inputs(spark, data_dir)
    return chunks.count_pages(inputs["bucket_objects"], inputs["page_texts"])


def document_text(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Concatenate each document's page texts and write the result to `document_texts`."""
    return Warehouse(spark, output).publish(
        "document_texts",
        chunks.concat_page_texts(Inputs(spark, data_dir)["page_texts"]),
    )


def extract_section(
    spark: SparkSession, data_dir: str, *, markers: SectionMarkers = SectionMarkers()
) -> DataFrame:
    """Extract the first trades section from each document, and flag documents that have none."""
    return sections.section_texts(stage(_read_section_parts(spark, data_dir, markers)))


def extract_all_sections(
    spark: SparkSession, data_dir: str, *, markers: SectionMarkers = SectionMarkers()
) -> DataFrame:
    """Extract every trades section, since bundles and long statements contain more than one."""
    return sections.extract_sections(
        stage(chunks.text_chunks(Inputs(spark, data_dir)["page_texts"])), markers
    )


def section_lines(
    spark: SparkSession, data_dir: str, *, markers: SectionMarkers = SectionMarkers()
) -> DataFrame:
    """Return each document's first section as numbered, tokenized lines, without loading any table."""
    return sections.numbered_lines(stage(_read_section_parts(spark, data_dir, markers)))


def check_row_widths(
    spark: SparkSession, data_dir: str, *, markers: SectionMarkers = SectionMarkers()
) -> DataFrame:
    """Report whether each document's section parses as a table, and how much its row widths vary."""
    return sections.row_widths(_read_section_parts(spark, data_dir, markers))


def text_rows_wide(
    spark: SparkSession, data_dir: str, *, markers: SectionMarkers = SectionMarkers()
) -> DataFrame:
    """Return the text path's trades in wide format, with one string column per known heading."""
    return sections.wide_text_rows(stage(_read_section_parts(spark, data_dir, markers)))


def load_text_table(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    markers: SectionMarkers = SectionMarkers()
) -> DataFrame:
    """Run the text path end to end: parse each section, append it to `pdf_text`, and return that table.

    Documents with mismatched row widths are written to `quarantined_sections`. Documents with no
    section or no rows succeed without storing anything.
    """
    warehouse = Warehouse(spark, output)
    with temporary_scratch(spark):
        _load_sections(stage(_read_section_parts(spark, data_dir, markers)), warehouse)
    return warehouse.pdf_text.read()


def retry_fused_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    markers: SectionMarkers = SectionMarkers()
) -> DataFrame:
    """Retry documents with mismatched row widths or no section, inserting a line feed between their pages.

    Recovered rows are appended to `pdf_text`; documents that still mismatch stay in `quarantined_sections`.
    """
    initial_statuses = check_row_widths(spark, data_dir, markers=markers).selectExpr(
        "doc_id", "status as old_status"
    )
    retry_docs = stage(
        initial_statuses.filter("old_status in ('width_mismatch', 'no_section')")
    )
    pages = KeySet(retry_docs, "doc_id").restrict(
        Inputs(spark, data_dir)["page_texts"], page_block()
    )
    parts = stage(sections.section_parts(chunks.add_page_separators(pages), markers))
    _load_sections(parts, Warehouse(spark, output))
    return retry_docs.join(sections.row_widths(parts), "doc_id").selectExpr(
        "doc_id",
        "old_status",
        "status as new_status",
        "if(status = 'ok', n_rows, 0) as n_rows",
    )


def page_note_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract note number, sheet, trade date and account from each page's text, without layout rules."""
    return notes.note_fields(Inputs(spark, data_dir)["page_texts"])


def split_bundled_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each file into the page ranges of its notes, so that rows can be attributed to the correct note."""
    return notes.note_page_ranges(page_note_fields(spark, data_dir))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate documents uploaded under different object keys, to avoid double-counting their rows."""
    inputs = Inputs(spark, data_dir)
    return notes.find_duplicate_objects(
        inputs["bucket_objects"], notes.content_digests(inputs["page_texts"])
    )


def duplicate_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster files that share notes, such as copies, reissues, bundles and excerpts."""
    return notes.cluster_by_shared_notes(page_note_fields(spark, data_dir))
