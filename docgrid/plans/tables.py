"""Jobs for inspecting each step of the table path without loading the target tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline

from docgrid.defaults import RUN_DATE
from docgrid.operators import grid, quality, regions, rules
from docgrid.pipeline import Collection
from docgrid.sinks.warehouse import Warehouse
from docgrid.sources.tables import Inputs
from docgrid.storage import stage


def load_rules(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compile the hand-written rules into typed areas with separators, defaults and target tables.

    Malformed rules are written to `invalid_rules` with all of their validation errors.
    """
    compiled_rules = rules.compile_rules(Inputs(spark, data_dir)["extraction_rules"])
    Warehouse(spark, output).publish(
        "invalid_rules", compiled_rules.select("rule_key", "problem").dropna()
    )
    return rules.rule_areas(compiled_rules).drop("strip_text", "page_ranges")


def assign_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a rule to each document, and flag documents whose rule is unknown or malformed."""
    collection = Collection.of_bucket(spark, data_dir)
    return rules.assign_rules(collection.objects, collection.rules).selectExpr(
        "doc_id", "rule_key", "rule_status as status"
    )


def region_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crop text fragments to the pages and areas of each document's rule, and remove its `strip_text` characters."""
    fragments = grid.area_fragments(Collection.of_bucket(spark, data_dir).areas())
    return fragments.select(
        "doc_id", "region", "area_idx", "page", "seq", "x0", "x_mid", "y0", "text"
    )


def grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the raw grid of each page table: rows by vertical position, columns by the rule's separators."""
    return grid.explode_grid(
        grid.page_grids(Collection.of_bucket(spark, data_dir).areas()),
        *grid.PAGE_TABLE_KEYS
    )


def promote_grid_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote each page table's first row to column names, and drop the leading column by its label."""
    cells = grid.named_cells(
        Collection.of_bucket(spark, data_dir).page_tables(),
        *grid.PAGE_TABLE_KEYS,
        "promoted"
    )
    return cells.select(
        *grid.PAGE_TABLE_KEYS, "row_idx", "col_idx", "promoted", "name", "value"
    )


def stack_page_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each document's page tables into one table per region, skipping those that cannot be aligned."""
    return regions.stacked_cells(
        regions.stack_tables(stage(Collection.of_bucket(spark, data_dir).page_tables()))
    )


def region_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the table count, row count and target table per document and region, or why nothing was extracted."""
    return (
        Collection.of_bucket(spark, data_dir)
        .region_reports()
        .select("doc_id", inline(array(*rules.REGIONS)))
    )


def document_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header values attached to all of a document's rows, and count mismatches on later pages."""
    headers = (
        Collection.of_bucket(spark, data_dir)
        .only_areas("a.region = 'header'")
        .page_tables()
    )
    return regions.header_variations(stage(headers))


def sanitize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each column heading to its database-safe name, and show which spellings map to the same name."""
    return quality.heading_spellings(
        Collection.of_bucket(spark, data_dir).page_tables()
    )


def main_rows_wide(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the default rule's trades in wide format, with header values and insertion date on every row."""
    return Collection.of_bucket(spark, data_dir).trades(run_date)


def document_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract debits, credits, fees and net from each document's small table, in either column or list layout."""
    small_tables = stage(
        Collection.of_bucket(spark, data_dir)
        .only_areas("a.region = 'small'")
        .page_tables()
    )
    return quality.extract_printed_totals(regions.stack_tables(small_tables))
