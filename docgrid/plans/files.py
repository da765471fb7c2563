"""Jobs that process raw PDF files.

Jobs that take `folder` read the files under it. If it is omitted, they unpack the `pdf_files` table into
a working folder and read that. Jobs that take a `decoder` can use it to read PDFs from any producer.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, sha2

from docgrid.defaults import RUN_DATE
from docgrid.operators import outcomes, pdf, regions, sections
from docgrid.operators.joins import broadcast_if_small, join_aggregate
from docgrid.operators.rules import assign_rules, compile_rules, with_default_rule
from docgrid.pipeline import FileBucket
from docgrid.session import run_concurrently
from docgrid.sinks.warehouse import Warehouse
from docgrid.sources.folder import DropFolder
from docgrid.sources.tables import Inputs
from docgrid.storage import stage, temporary_scratch


def _read_stored_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir)["pdf_files"]


def _create_drop_folder(
    spark: SparkSession, data_dir: str, folder: str | None, rule: str | None = None
) -> DropFolder:
    if folder:
        return DropFolder(spark, folder, rule)
    return DropFolder.unpack(Inputs(spark, data_dir).on_all_cores("pdf_files"), rule)


def scan_documents(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """List a folder's PDF files with size, digest and a basic validity check, and map duplicates to their original."""
    drop_folder = _create_drop_folder(spark, data_dir, folder)
    listing = stage(
        drop_folder.listing().filter(col("file_name").rlike(r"(?i)\.pdf\z"))
    )
    checks = sha2("content", 256).alias("sha256"), pdf.classify_file().alias("kind")
    files = stage(
        listing.join(drop_folder.read(listing).select("file_id", *checks), "file_id")
    )
    originals = files.groupBy("sha256").agg(F.min("file_id").alias("first_file_id"))
    return join_aggregate(files, originals, ["sha256"]).selectExpr(
        "file_id",
        "file_name",
        "size_bytes as n_bytes",
        "sha256",
        "kind",
        "first_file_id",
    )


def decode_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each stored file into its page texts; an unreadable file yields one row with the failure status."""
    pages = pdf.decode_files(_read_stored_files(spark, data_dir))
    return pages.select("file_id", "page", "status", pdf.page_text())


def decode_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each readable stored file into positioned text fragments, the input to table extraction."""
    return pdf.explode_in_drawing_order(
        pdf.decode_files(_read_stored_files(spark, data_dir)), "file_id", "pieces"
    )


def decode_ruling_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each readable file in `ruled_files` into its stroked line segments, for the lattice flavor.

    A stroked rectangle yields its four sides; a filled rectangle yields none.
    """
    return pdf.explode_in_drawing_order(
        pdf.decode_files(Inputs(spark, data_dir)["ruled_files"]), "file_id", "segments"
    )


def decode_protected_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decrypt each encrypted file with its rule's password and decode its pages.

    Passwords are passed only as column values, so they never appear in query plans, logs, tables or results.
    """
    inputs = Inputs(spark, data_dir)
    passwords = broadcast_if_small(
        inputs["extraction_rules"].select("rule_key", "password")
    )
    files = with_default_rule(
        inputs["pdf_files"].filter("contains(content, binary('/Encrypt'))")
    )
    status = expr("if(status = 'encrypted', 'no_password', status) as status")
    pages = pdf.decode_files(
        files.join(passwords, "rule_key", "left"), password=col("password")
    )
    return pages.filter("locked").select("file_id", "page", status, pdf.page_text())


def decode_general_pdf(
    spark: SparkSession, data_dir: str, *, decoder: pdf.Decoder | None = None
) -> DataFrame:
    """Return each page's text and positioned fragments as the loaders would receive them, with any decode errors.

    Use it to find files that need a custom decoder, and to test one. A decode error never fails the job.
    """
    pages = pdf.decode_files(Inputs(spark, data_dir).on_all_cores("pdf_files"), decoder)
    return pages.select("file_id", "page", "status", "error", pdf.page_text(), "pieces")


def load_pdf_text(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    decoder: pdf.Decoder | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run text extraction on a folder of files, append the rows to `pdf_text`, and return that table.

    Files that are empty, unreadable or encrypted, or have a width mismatch, go to `quarantined_text_files`.
    """
    warehouse = Warehouse(spark, output)
    with temporary_scratch(spark):
        bucket = FileBucket(
            _create_drop_folder(spark, data_dir, folder), decoder=decoder
        )
        collection = bucket.open(stage(bucket.listing()))
        parts = stage(collection.section_parts())
        reports = outcomes.with_text_status(
            collection.objects, sections.row_widths(parts)
        )
        failures = outcomes.extract_failures(reports, ["decode", "text"])
        run_concurrently(
            spark,
            lambda: warehouse.pdf_text.append(sections.text_cells(parts)),
            lambda: warehouse.quarantine("text_files").replace(
                failures, keys=collection.objects
            ),
        )
    return warehouse.pdf_text.read().withColumnRenamed("doc_id", "file_id")


def load_pdf_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    decoder: pdf.Decoder | None = None,
    rule: str | None = None,
    lattice: bool = False,
    output: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Run table extraction on a folder of files, append the cells to `targets`, and return that table.

    `rule` selects the rule for all files, and `lattice` enables regions of that flavor. Files that
    cannot be decoded or have no usable rule go to `quarantined_table_files`.
    """
    warehouse = Warehouse(spark, output)
    compiled_rules = compile_rules(Inputs(spark, data_dir)["extraction_rules"])
    with temporary_scratch(spark):
        bucket = FileBucket(
            _create_drop_folder(spark, data_dir, folder, rule),
            compiled_rules,
            decoder,
            lattice,
        )
        collection = bucket.open(stage(bucket.listing()))
        text_status = expr("if(why_unreadable is null, null, 'unreadable')")
        reports = assign_rules(collection.objects, compiled_rules).withColumn(
            "text_status", text_status
        )
        failures = outcomes.extract_failures(reports, ["decode", "rule"])
        run_concurrently(
            spark,
            lambda: warehouse.targets.append(
                regions.target_cells(stage(collection.page_tables()), run_date)
            ),
            lambda: warehouse.quarantine("table_files").replace(
                failures, keys=collection.objects
            ),
        )
    return warehouse.targets.read().withColumnRenamed("doc_id", "file_id")
