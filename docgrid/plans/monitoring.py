"""Jobs that monitor extraction outcomes and data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, explode_outer

from docgrid.operators import grid, outcomes, quality, regions, rules, sections
from docgrid.operators.joins import repartition_by_row_count
from docgrid.operators.pages import PAGE_KEYS, page_pieces
from docgrid.pipeline import Collection
from docgrid.session import run_concurrently
from docgrid.sinks.warehouse import Warehouse
from docgrid.sources.tables import Inputs
from docgrid.storage import stage

FRAGMENTS_PER_TASK = 500_000


def _read_declared_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.declared_columns(Inputs(spark, data_dir)["target_columns"])


def document_outcome(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Combine the text and table paths into one outcome per document, flagging successes that stored no rows.

    The result is written to `document_outcomes`.
    """
    columns = (
        "doc_id",
        "text_status",
        "rule_status",
        "main_status",
        "small_status",
        "outcome",
        "stored_nothing",
    )
    reports = Collection.of_bucket(spark, data_dir).reports()
    return Warehouse(spark, output).publish(
        "document_outcomes", reports.select(*columns)
    )


def quarantine_documents(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert extraction failures, with their stage and reason, into `quarantined_documents` and return that table.

    A rerun replaces a document's existing rows, or deletes them if the document no longer fails.
    """
    collection = Collection.of_bucket(spark, data_dir)
    quarantine = Warehouse(spark, output).quarantine("documents")
    quarantine.replace(
        outcomes.extract_failures(collection.reports()), keys=collection.objects
    )
    return quarantine.read()


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents, outcomes and extracted rows by upload day and rule, with subtotals."""
    return outcomes.outcome_metrics(Collection.of_bucket(spark, data_dir).reports())


def reconcile_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the trades extracted from each document by the text path and the table path."""
    collection = Collection.of_bucket(spark, data_dir).only_areas("a.region = 'main'")
    parts, tables = run_concurrently(
        spark,
        lambda: stage(collection.section_parts()),
        lambda: stage(collection.page_tables()),
    )
    reconciled_df = outcomes.reconcile_text_and_table_rows(
        sections.text_rows(parts), regions.stack_tables(tables)
    )
    return reconciled_df.join(collection.objects, "doc_id", "left_semi")


def check_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each document against its target schemas and list missing, unexpected and duplicate columns."""
    tables = stage(Collection.of_bucket(spark, data_dir).page_tables().drop("grid"))
    return quality.find_schema_violations(
        stage(regions.load_names(tables)), _read_declared_columns(spark, data_dir)
    )


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each rule's separators fit its documents, to find columns that split text or are empty."""
    collection = Collection.of_bucket(spark, data_dir)
    return quality.column_coverage(
        rules.rule_areas(collection.rules), grid.area_fragments(collection.areas())
    )


def best_fit_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all valid rules on each document and select the one that best matches its target's declared columns.

    Each page is shuffled once and evaluated against all rules within its partition; only column names are passed on.
    Fragments are grouped by page after that shuffle, because the scan tasks could not sort them in memory.
    """
    collection = Collection.of_bucket(spark, data_dir)
    candidates = (
        collection.rules.filter("problem is null")
        .agg(collect_list("rule_key"))
        .scalar()
    )
    pages = page_pieces(
        repartition_by_row_count(collection.fragments, PAGE_KEYS, FRAGMENTS_PER_TASK)
    )
    pages = pages.withColumn("candidates", candidates).withColumn(
        "rule_key", explode_outer("candidates")
    )
    column_names = regions.load_names(
        stage(grid.page_tables(grid.crop_areas(pages, collection.rules)).drop("grid"))
    )
    return quality.select_best_rules(
        rules.with_default_rule(collection.objects),
        column_names,
        _read_declared_columns(spark, data_dir),
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each target table column: completeness, value length, numeric content and approximate cardinality."""
    return quality.column_profiles(
        regions.content_tables(
            stage(Collection.of_bucket(spark, data_dir).page_tables())
        )
    )
