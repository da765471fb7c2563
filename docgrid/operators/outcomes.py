"""Per-document outcomes of text extraction and table extraction."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, expr, lit, regexp_replace

from docgrid.functions.text import WHITE_SPACE_CLASS
from docgrid.operators.rules import REGIONS

# Maps each stage to SQL expressions for its failure reason (null if it did not fail) and its detail message.
_STAGES = {
    "decode": (
        "if(text_status = 'unreadable', why_unreadable, null)",
        "'No page could be read from the file, which has ' || size_bytes || ' bytes.'",
    ),
    "text": (
        "if(text_status = 'width_mismatch', text_status, null)",
        "'The section has ' || header_width || ' headings, but its widest row has ' || max_width || ' values.'",
    ),
    "rule": (
        "nullif(rule_status, 'ok')",
        """'Rule "' || rule_key || '" ' || coalesce('is malformed: ' || problem, 'does not exist') || '.'""",
    ),
} | {
    region: (
        f"if({region}.status in ('ambiguous_columns', 'other_flavor'), {region}.status, null)",
        f"""if({region}.status = 'other_flavor',
               'The rule asks for ruled tables here, which load_lattice_regions extracts.',
               'The ' || {region}.n_tables || ' page tables repeat a column name and differ in their columns.')""",
    )
    for region in REGIONS
}


def with_text_status(documents: DataFrame, row_widths: DataFrame) -> DataFrame:
    """Add the text extraction result from `sections.row_widths`. Documents without pages are 'unreadable'."""
    text_results = row_widths.selectExpr(
        "doc_id",
        "status as text_status",
        "header_width",
        "max_width",
        "if(status = 'ok', n_rows, 0) as text_rows",
    )
    return documents.join(text_results, "doc_id", "left").fillna(
        {"text_status": "unreadable", "text_rows": 0}
    )


def with_outcome(reports: DataFrame) -> DataFrame:
    """Add each document's overall outcome to reports that already have text and region statuses.

    Text extraction succeeds unless the document is unreadable or has a width mismatch. Table
    extraction succeeds whenever the rule is valid. Either can succeed without producing rows.
    """
    success_count_sql = "int(text_status not in ('unreadable', 'width_mismatch')) + int(rule_status = 'ok')"
    return reports.selectExpr(
        "*",
        f"array('failed', 'partial', 'ok')[{success_count_sql}] as outcome",
        "main.status as main_status",
        "small.status as small_status",
        "'ok' not in (text_status, main.status, small.status) as stored_nothing",
        "main.n_rows as main_rows",
        "small.n_rows as small_rows",
    )


def extract_failures(
    reports: DataFrame, stages: Iterable[str] = tuple(_STAGES)
) -> DataFrame:
    """Return (doc_id, stage, object_key, reason, detail) for each of `stages` at which a document failed."""
    check_template = "struct('{}' as stage, {} as reason, {} as detail)"
    checks_sql = ", ".join(
        check_template.format(stage, *_STAGES[stage]) for stage in stages
    )
    return (
        reports.selectExpr("doc_id", "object_key", f"inline(array({checks_sql}))")
        .filter("reason is not null")
        .select("doc_id", "stage", "object_key", "reason", "detail")
    )


def outcome_metrics(reports: DataFrame) -> DataFrame:
    """Roll up document, outcome and row counts per upload day and rule, per day, and overall."""
    # A rollup over empty input has no grand total row, so add a null placeholder that affects no counts.
    placeholder = reports.sparkSession.sql("select bigint(null) as doc_id")
    return (
        reports.unionByName(placeholder, allowMissingColumns=True)
        .withColumn("upload_day", col("uploaded_at").cast("date"))
        .rollup("upload_day", "rule_key")
        .agg(
            expr(
                "case grouping_id() when 0 then 'day_rule' when 1 then 'day' else 'all' end as level"
            ),
            expr("count(doc_id) as n_docs"),
            *(
                expr(f"count_if(outcome = '{outcome}') as n_{outcome}")
                for outcome in ("ok", "partial", "failed")
            ),
            expr("count_if(outcome = 'ok' and stored_nothing) as n_silent"),
            expr("coalesce(sum(text_rows), 0) as text_rows"),
            expr("coalesce(sum(main_rows + small_rows), 0) as table_rows"),
        )
        .filter("n_docs > 0 or level = 'all'")
        .selectExpr("level", "* except (level)")
    )


def reconcile_text_and_table_rows(
    text_rows: DataFrame, main_tables: DataFrame
) -> DataFrame:
    """Compare `sections.text_rows` with the stacked tables and return (doc_id, n_text, n_table, n_matched, agree).

    Rows are matched one-to-one by value, ignoring characters that text and table extraction handle differently.
    """

    def row_signature(values_sql: str) -> Column:
        return regexp_replace(
            array_join(expr(values_sql), ""), f"[./n{WHITE_SPACE_CLASS}]+", ""
        ).alias("signature")

    text_signatures = text_rows.select(
        "doc_id", row_signature("tokens"), lit(True).alias("is_text")
    )
    table_signatures = main_tables.selectExpr(
        "doc_id", "columns", "explode(grid) as cells"
    ).select(
        "doc_id",
        row_signature("transform(columns, c -> cells[c.col_idx])"),
        lit(False).alias("is_text"),
    )
    count_exprs = {
        "n_text": "n_text",
        "n_table": "n_table",
        "n_matched": "least(n_text, n_table)",
    }
    return (
        text_signatures.unionByName(table_signatures)
        .groupBy("doc_id", "signature")
        .agg(
            expr("count_if(is_text) as n_text"),
            expr("count_if(not is_text) as n_table"),
        )
        .groupBy("doc_id")
        .agg(
            *(
                expr(f"sum(if(signature = '', 0, {count})) as {name}")
                for name, count in count_exprs.items()
            )
        )
        .withColumn("agree", expr("n_text = n_matched and n_table = n_matched"))
    )
