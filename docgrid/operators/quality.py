"""Data quality checks of extracted tables against their rules and target schemas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    when,
    xxhash64,
)

from docgrid.defaults import TOTALS
from docgrid.functions.names import clean_name
from docgrid.functions.notation import read_amount
from docgrid.operators.joins import join_aggregate, lookup_table
from docgrid.storage import stage

LOAD_KEYS = ["doc_id", "target_table"]

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
_SKETCH_BITS = 14


def declared_columns(target_columns: DataFrame) -> DataFrame:
    """Return (target_table, declared, required) with the sorted column names of each declared table."""
    return lookup_table(
        target_columns.groupBy("target_table").agg(
            expr("sort_array(collect_set(column_name)) as declared"),
            expr(
                "sort_array(collect_set(if(required, column_name, null))) as required"
            ),
        )
    )


def find_schema_violations(column_names: DataFrame, schemas: DataFrame) -> DataFrame:
    """Validate `regions.load_names` against `declared_columns`.

    Returns one (doc_id, target_table, column_name, problem) row per violation.
    """
    column_names = column_names.join(schemas, "target_table", "left").withColumn(
        "known", expr("array_contains(declared, name)")
    )
    column_violations = column_names.filter("declared is not null").selectExpr(
        *LOAD_KEYS,
        "name as column_name",
        "explode(array_compact(array(if(known, null, 'unexpected'), if(repeated, 'repeated', null)))) as problem",
    )
    load_violations = (
        column_names.groupBy(*LOAD_KEYS)
        .agg(expr("collect_set(if(known, name, null)) as present"))
        .join(schemas, "target_table", "left")
        .selectExpr(
            *LOAD_KEYS,
            "explode(coalesce(array_except(required, present), array(''))) as column_name",
            "if(required is null, 'unknown_table', 'missing') as problem",
        )
    )
    return column_violations.unionByName(load_violations)


def select_best_rules(
    documents: DataFrame, column_names: DataFrame, schemas: DataFrame
) -> DataFrame:
    """Select each document's highest-scoring rule, given `regions.load_names` for every candidate rule.

    A rule scores +1 for each declared column it extracts and -1 for each undeclared one, and must score
    above 0. Ties are broken by the document's assigned `rule_key`, then by the smallest key.
    """
    rule_scores = (
        column_names.join(schemas, "target_table", "left")
        .groupBy("doc_id", "rule_key")
        .agg(expr("int(sum(if(array_contains(declared, name), 1, -1))) as score"))
        .filter("score > 0")
    )
    sort_key_sql = (
        "struct(-score as loss, rule_key != assigned_rule as other, rule_key)"
    )
    return (
        documents.selectExpr("doc_id", "rule_key as assigned_rule")
        .join(rule_scores, "doc_id", "left")
        .groupBy("doc_id", "assigned_rule")
        .agg(
            expr(f"min({sort_key_sql}).rule_key as best_rule"),
            F.max("score").alias("best_score"),
        )
    )


def heading_spellings(tables: DataFrame) -> DataFrame:
    """Return (name, clean_name, n_docs, n_spellings) for every column name in `grid.page_tables`."""
    headings = stage(
        tables.selectExpr("doc_id", "explode(transform(columns, c -> c.name)) as name")
        .groupBy("name")
        .agg(count_distinct("doc_id").alias("n_docs"))
        .withColumn("clean_name", clean_name("name"))
    )
    spelling_counts = headings.groupBy("clean_name").agg(
        count("*").alias("n_spellings")
    )
    return join_aggregate(headings, spelling_counts, ["clean_name"]).select(
        "name", "clean_name", "n_docs", "n_spellings"
    )


def column_coverage(areas: DataFrame, fragments: DataFrame) -> DataFrame:
    """Aggregate `grid.area_fragments` statistics for every column of the 'stream' areas in `rules.rule_areas`."""
    column_keys = ["rule_key", "region", "area_idx", "col_idx"]
    fragment_stats = fragments.groupBy(*column_keys).agg(
        expr("count(*) as n_fragments"),
        expr("count(distinct doc_id) as n_docs"),
        expr("count_if(exists(separators, s -> x0 < s and s < x1)) as n_straddling"),
        expr("min(x0) as min_x0"),
        expr("max(x1) as max_x1"),
    )
    return (
        areas.filter("flavor = 'stream'")
        .selectExpr(
            "rule_key",
            "region",
            "area_idx",
            "explode(sequence(0, size(separators))) as col_idx",
        )
        .join(fragment_stats, column_keys, "left")
        .fillna(0, ["n_fragments", "n_docs", "n_straddling"])
    )


def column_profiles(content: DataFrame) -> DataFrame:
    """Profile each target column of `regions.content_tables`: counts, maximum length and approximate distinct count.

    A header value is read once per table and weighted by the number of rows it is copied to.
    """
    values_sql = (
        "if(origin = 'header', array(value), transform(grid, cells -> cells[col_idx]))"
    )
    weight = col("weight")
    return (
        content.filter("n_rows > 0")
        .selectExpr("target_table", "n_rows", "grid", "inline_outer(fields)")
        .selectExpr(
            "target_table",
            "name",
            "if(origin = 'header', n_rows, 1) as weight",
            f"explode({values_sql}) as value",
        )
        .withColumn("numeric", read_amount("value").isNotNull())
        .groupBy("target_table", "name")
        .agg(
            F.sum(weight).alias("n_cells"),
            expr("sum(if(value = '', weight, 0)) as n_empty"),
            expr("sum(if(numeric, weight, 0)) as n_numeric"),
            expr("max(length(value)) as max_length"),
            # Hash the values first because the HLL sketch ignores empty strings.
            hll_sketch_estimate(hll_sketch_agg(xxhash64("value"), _SKETCH_BITS)).alias(
                "approx_distinct"
            ),
        )
    )


def extract_printed_totals(small_tables: DataFrame) -> DataFrame:
    """Sum each document's `TOTALS` from its stacked small tables and count the unparseable amounts.

    With `fix_header` the labels are the column names; otherwise each row holds a label and an amount.
    """
    pairs_sql = """
        case when fix_header then transform(columns, c -> struct(c.name as label, cells[c.col_idx] as text))
             when size(cells) > 2 then array(struct(cells[1] as label, cells[2] as text)) end
    """
    label, amount = col("label"), col("amount")
    return (
        small_tables.selectExpr(
            "doc_id", "fix_header", "columns", "explode(grid) as cells"
        )
        .selectExpr("doc_id", f"inline_outer({pairs_sql})")
        .withColumns({"label": clean_name("label"), "amount": read_amount("text")})
        .groupBy("doc_id")
        .agg(
            *(F.sum(when(label == name, amount)).alias(name) for name in TOTALS),
            count_if(label.isin(*TOTALS) & (col("text") != "") & amount.isNull()).alias(
                "n_unreadable"
            ),
        )
    )
