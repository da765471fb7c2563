"""Multi-page table extraction: stack a document's page tables and attach its header to their rows.

`tables` is the output of `grid.page_tables`. Stacking reads it twice, so stage it first.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, posexplode, transform, when

from docgrid.functions.names import clean_name
from docgrid.functions.times import midnight
from docgrid.operators.blocks import page_block
from docgrid.operators.grid import named_cells
from docgrid.operators.joins import repartition_by_row_count, join_summaries, task_count
from docgrid.operators.rules import REGIONS

TABLES_PER_TASK = 50_000

_BLOCK_KEYS = ["doc_id", "region", "block"]

# A region's tables cannot be aligned if one has duplicate column names and their column lists differ.
# Three aggregates detect this without comparing tables pairwise.
_SUMMARY_AGGREGATES = (
    "count(*) as n_tables",
    "sum(n_rows) as n_rows",
    "min(if(n_rows > 0, columns.name, null)) as least_names",
    "max(if(n_rows > 0, columns.name, null)) as greatest_names",
    "bool_or(size(array_distinct(columns.name)) < size(columns)) as repeats_name",
)
_IS_AMBIGUOUS = "repeats_name and least_names != greatest_names"


def _summarise(tables: DataFrame, keys: list[str], header: str) -> DataFrame:
    """Group by `keys` and compute `_SUMMARY_AGGREGATES` and `first_header`.

    `first_header` holds the position of the first non-empty header table, with the `header` expression as `cells`.
    """
    first_header_sql = f"min(if(region = 'header' and n_rows > 0, struct(page, area_idx, {header} as cells), null))"
    return tables.groupBy(*keys).agg(
        *map(expr, _SUMMARY_AGGREGATES), expr(f"{first_header_sql} as first_header")
    )


def region_summaries(tables: DataFrame) -> DataFrame:
    """Return (doc_id, rule_key, region, n_tables, ambiguous, n_rows, header_names) for each region with tables.

    Ambiguous regions report zero rows. `header_names` holds the column names of a header region's first row.
    """
    return _summarise(
        tables, ["doc_id", "rule_key", "region"], "columns.name"
    ).selectExpr(
        "doc_id",
        "rule_key",
        "region",
        "n_tables",
        f"{_IS_AMBIGUOUS} as ambiguous",
        f"if({_IS_AMBIGUOUS}, 0, n_rows) as n_rows",
        f"if({_IS_AMBIGUOUS}, null, first_header.cells) as header_names",
    )


def with_region_statuses(
    documents: DataFrame, tables: DataFrame, lattice: bool = False
) -> DataFrame:
    """Add one (region, status, n_tables, n_rows, target_table) struct per region to the `rules.assign_rules` output.

    `lattice` indicates whether `tables` includes lattice tables.
    """
    summaries = (
        region_summaries(tables)
        .groupBy("doc_id")
        .agg(
            expr(
                "map_from_entries(collect_list(struct(region, struct(n_tables, ambiguous, n_rows)))) as found"
            )
        )
    )

    def build_status(region: str) -> Column:
        area = f"filter(areas, a -> a.region = '{region}')[0]"
        summary = f"found['{region}']"
        return expr(f"""
            struct('{region}' as region,
                   case when rule_status != 'ok' then 'bad_rule'
                        when {area}.flavor != 'stream' and not {lattice} then 'other_flavor'
                        when {summary}.ambiguous then 'ambiguous_columns'
                        when {summary}.n_rows > 0 then 'ok'
                        else 'empty' end as status,
                   coalesce({summary}.n_tables, 0) as n_tables,
                   coalesce({summary}.n_rows, 0) as n_rows,
                   {area}.target_table as target_table)
        """)

    return (
        documents.join(summaries, "doc_id", "left")
        .withColumns({name: build_status(name) for name in REGIONS})
        .drop("found")
    )


def stack_tables(tables: DataFrame) -> DataFrame:
    """Return the tables of unambiguous regions with `rows_before`, each table's row offset within its region.

    `header` holds the cells (col_idx, name, value) of the document's first header row, if any.
    Row counts are pre-aggregated by page block, so document-level windows process one row per block.
    """
    tables = tables.withColumn("block", page_block())
    first_row_sql = "transform(columns, c -> struct(c.col_idx, c.name, grid[0][c.col_idx] as value))"
    region_window = "partition by doc_id, region"
    preceding_frame = "rows between unbounded preceding and 1 preceding"
    block_summaries = (
        _summarise(tables, _BLOCK_KEYS, first_row_sql)
        .repartition("doc_id")
        .selectExpr(
            *_BLOCK_KEYS,
            "first_header",
            f"min(least_names) over ({region_window}) as least_names",
            f"max(greatest_names) over ({region_window}) as greatest_names",
            f"bool_or(repeats_name) over ({region_window}) as repeats_name",
            f"coalesce(sum(n_rows) over ({region_window} order by block {preceding_frame}), 0) as rows_before",
        )
        .filter(f"not ({_IS_AMBIGUOUS})")
        .selectExpr(
            *_BLOCK_KEYS,
            "rows_before",
            "min(first_header) over (partition by doc_id) as first_header",
        )
        .selectExpr(
            *_BLOCK_KEYS,
            "rows_before",
            "coalesce(first_header.cells, array()) as header",
        )
    )
    offset_in_block = f"coalesce(sum(n_rows) over ({region_window}, block order by page, area_idx {preceding_frame}), 0)"
    return join_summaries(tables, block_summaries, _BLOCK_KEYS).withColumn(
        "rows_before", expr(f"int(rows_before + {offset_in_block})")
    )


def stacked_cells(stacked_tables: DataFrame, *extra_columns: str) -> DataFrame:
    """Return (doc_id, region, row_no, col_idx, page, name, value, *extra_columns) for every cell of `stack_tables`."""
    return named_cells(
        stacked_tables, "doc_id", "region", "page", "rows_before", *extra_columns
    ).selectExpr(
        "doc_id",
        "region",
        "rows_before + row_idx as row_no",
        "col_idx",
        "page",
        "name",
        "value",
        *extra_columns,
    )


def target_name(name: Column) -> Column:
    """Return the target column name for a heading, normalized unless the region's `sanitize` is off."""
    return when(col("sanitize"), clean_name(name)).otherwise(name)


def content_tables(tables: DataFrame) -> DataFrame:
    """Return the stacked main and small tables with `fields`: one (origin, col_idx, name, value) per output column.

    The table's own columns come first with null values, followed by the header columns with their values.
    """
    fields = expr("""
        transform(columns, c -> struct('content' as origin, c.col_idx, c.name, string(null) as value))
        || transform(header, h -> struct('header' as origin, h.col_idx, h.name, h.value))
    """)
    renamed_fields = transform(
        fields, lambda field: field.withField("name", target_name(field["name"]))
    )
    return (
        stack_tables(tables)
        .filter("target_table is not null")
        .withColumn("fields", renamed_fields)
    )


def target_cells(tables: DataFrame, run_date: date) -> DataFrame:
    """Return the cells to load into the target tables: every main and small row, each with the header cells.

    Every task writes one file per target, so the partition count follows the input size, not the session setting.
    """
    keys = ("doc_id", "region", "target_table")
    return (
        content_tables(tables)
        .selectExpr(
            *keys, "rows_before", "fields", "posexplode(grid) as (row_idx, cells)"
        )
        .selectExpr(
            *keys, "rows_before + row_idx as row_no", "cells", "inline_outer(fields)"
        )
        .withColumns(
            {
                "value": expr("coalesce(value, cells[col_idx])"),
                "insertion_date": midnight(run_date),
            }
        )
        .select(
            "doc_id",
            "region",
            "row_no",
            "origin",
            "col_idx",
            "target_table",
            "name",
            "value",
            "insertion_date",
        )
        .coalesce(task_count(tables))
    )


def wide_rows(
    content: DataFrame, target_table: str, columns: dict[str, str], run_date: date
) -> DataFrame:
    """Return one target's `content_tables` rows in wide format: doc_id, row_no, the columns and insertion_date.

    `columns` maps cell names to output columns. Each column takes the first cell with that name,
    or null if there is none. Names are resolved once per table, and no shuffle is needed.
    """
    cell_names = lit(list(columns)).cast("array<string>")
    matches = transform(
        cell_names,
        lambda name: get(F.filter("fields", lambda field: field["name"] == name), 0),
    )
    value_columns = (
        expr(f"coalesce(picked[{i}].value, cells[picked[{i}].col_idx])").alias(column)
        for i, column in enumerate(columns.values())
    )
    return (
        content.filter(col("target_table") == target_table)
        .select(
            "doc_id",
            "rows_before",
            matches.alias("picked"),
            posexplode("grid").alias("row_idx", "cells"),
        )
        .select("doc_id", expr("rows_before + row_idx as row_no"), *value_columns)
        .withColumn("insertion_date", midnight(run_date))
    )


def header_variations(tables: DataFrame) -> DataFrame:
    """For each cell in a document's first header row, count later cells of that name and distinct differing values."""
    cells = stacked_cells(stack_tables(tables.filter("region = 'header'")), "header")
    matching_cells_sql = (
        "filter(header, h -> h.name = name and (row_no > 0 or h.col_idx = col_idx))"
    )
    return (
        cells.selectExpr(
            "doc_id", "row_no", "page", "value as seen", f"inline({matching_cells_sql})"
        )
        .groupBy("doc_id", "col_idx", "name", "value")
        .agg(
            expr("min(page) as page"),
            expr("count_if(row_no > 0) as n_later"),
            expr("count(distinct seen) - 1 as n_other_values"),
        )
        .select(
            "doc_id", "col_idx", "page", "name", "value", "n_later", "n_other_values"
        )
    )


def load_names(tables: DataFrame) -> DataFrame:
    """Return (doc_id, rule_key, target_table, name, repeated) for each column name a document loads into a target.

    `repeated` marks names duplicated within a row. The `grid` column is not required. Each table's array
    of names is shuffled once and exploded only after partitioning by document and rule.
    """
    partition_keys = ["doc_id", "rule_key"]
    region_window = "over (partition by doc_id, rule_key, region)"
    first_header_sql = "min(if(region = 'header', struct(page, area_idx, names), null))"
    headings = tables.filter("n_rows > 0").selectExpr(
        *partition_keys,
        "region",
        "page",
        "area_idx",
        "target_table",
        "sanitize",
        "columns.name as names",
    )
    return (
        repartition_by_row_count(headings, partition_keys, TABLES_PER_TASK)
        .selectExpr(
            "*",
            f"min(names) {region_window} as least_names",
            f"max(names) {region_window} as greatest_names",
            f"bool_or(size(array_distinct(names)) < size(names)) {region_window} as repeats_name",
        )
        .filter(f"not ({_IS_AMBIGUOUS})")
        .selectExpr(
            "*", f"{first_header_sql} over (partition by doc_id, rule_key) as header"
        )
        .filter("target_table is not null")
        .withColumn(
            "names",
            transform(expr("names || coalesce(header.names, array())"), target_name),
        )
        .selectExpr(
            "doc_id",
            "rule_key",
            "target_table",
            "names",
            "posexplode_outer(names) as (position, name)",
        )
        .groupBy("doc_id", "rule_key", "target_table", "name")
        .agg(expr("bool_or(array_position(names, name) <= position) as repeated"))
    )
