"""Validate and parse hand-written extraction rules, and assign them to documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, inline, lit

from docgrid.defaults import DEFAULT_RULE
from docgrid.operators.joins import lookup_table

REGIONS = ("header", "main", "small")

# Regex patterns for validating rule settings.
_NUMBER_PATTERN = " *-?[0-9]+([.][0-9]+)? *"
_PAGE_ITEM_PATTERN = " *[0-9]{1,9}(-([0-9]{1,9}|end))? *"
_FLAVOR_PATTERN = "stream|lattice"
_PAGES_PATTERN = f"all|{_PAGE_ITEM_PATTERN}(,{_PAGE_ITEM_PATTERN})*+"
_AREA_PATTERN = f"{_NUMBER_PATTERN}(,{_NUMBER_PATTERN}){{3}}"
_COLUMNS_PATTERN = f"{_NUMBER_PATTERN}(,{_NUMBER_PATTERN})*+"

# SQL expression for each region's target table name.
_TARGET_TABLE_EXPRS = {
    "header": "string(null)",
    "main": "lower('fatura_' || coalesce(name, 'default_main'))",
    "small": "lower('fatura_' || coalesce(name, 'default_small') || '_small')",
}


def _is_malformed(setting: str, pattern: str) -> str:
    return rf"{setting} not rlike r'\A({pattern})\z'"


def _validation_errors() -> Column:
    """Return all of a rule's validation errors as one message, or null if the rule is valid."""
    checks = {
        f"{setting} is missing": f"{setting} is null" for setting in ("flavor", "pages")
    }
    for prefix in ("", *(f"{region}_" for region in REGIONS)):
        checks[f"{prefix}flavor is neither stream nor lattice"] = _is_malformed(
            f"{prefix}flavor", _FLAVOR_PATTERN
        )
        checks[f"{prefix}pages is not a list of pages"] = _is_malformed(
            f"{prefix}pages", _PAGES_PATTERN
        )
    for region in REGIONS:
        areas = f"{region}_areas"
        columns = f"{region}_columns"
        checks |= {
            f"{areas} needs four numbers per area": f"exists({areas}, a -> a is null or {_is_malformed('a', _AREA_PATTERN)})",
            f"{columns} needs lists of numbers": f"exists({columns}, c -> c is null or {_is_malformed('c', _COLUMNS_PATTERN)})",
            f"{areas} and {columns} differ in length": (
                f"size({areas}) > 0 and size({columns}) > 0 and size({areas}) != size({columns})"
            ),
        }
    errors_sql = ", ".join(
        f"if({condition}, '{message}', null)" for message, condition in checks.items()
    )
    return expr(f"nullif(concat_ws('; ', {errors_sql}), '')")


def _areas(region: str) -> str:
    """Build the SQL that parses one region's areas for a valid rule, defaulting to a single full-page area."""
    pages_sql = f"coalesce({region}_pages, pages)"
    return f"""
        transform(if(size({region}_areas) > 0, {region}_areas, array(string(null))), (box, i) -> struct(
            '{region}' as region,
            i as area_idx,
            double(split_part(box, ',', 1)) as x1,
            double(split_part(box, ',', 2)) as y1,
            double(split_part(box, ',', 3)) as x2,
            double(split_part(box, ',', 4)) as y2,
            coalesce(sort_array(cast(split(get({region}_columns, i), ',') as array<double>)), array()) as separators,
            coalesce({region}_flavor, flavor) as flavor,
            {pages_sql} as pages,
            coalesce({region}_fix, true) as fix_header,
            {"coalesce(small_sanitize, true)" if region == "small" else "true"} as sanitize,
            {_TARGET_TABLE_EXPRS[region]} as target_table,
            coalesce(strip_text, '') as strip_text,
            transform(split({pages_sql}, ','), item -> struct(
                try_cast(substring_index(item, '-', 1) as int) as first_page,
                try_cast(substring_index(item, '-', -1) as int) as last_page)) as page_ranges))
    """


def compile_rules(rules: DataFrame) -> DataFrame:
    """Return one (rule_key, problem, areas) row per rule. `areas` is null if the rule is invalid.

    Open-ended page range bounds ('all', 'end') are null. Passwords are excluded from the result.
    """
    areas_sql = (
        f"if(problem is null, concat({', '.join(map(_areas, REGIONS))}), null) as areas"
    )
    return lookup_table(
        rules.withColumn("problem", _validation_errors()).selectExpr(
            "rule_key", "problem", areas_sql
        )
    )


def rule_areas(compiled_rules: DataFrame) -> DataFrame:
    """Return one row per area of every valid rule."""
    return compiled_rules.select("rule_key", inline("areas"))


def only_areas(compiled_rules: DataFrame, condition: str) -> DataFrame:
    """Filter each rule's areas by a SQL condition on the area `a`, dropping rules with no matching area."""
    return compiled_rules.withColumn(
        "areas", expr(f"filter(areas, a -> {condition})")
    ).filter("size(areas) > 0")


def with_default_rule(documents: DataFrame) -> DataFrame:
    return documents.withColumn("rule_key", coalesce("rule_key", lit(DEFAULT_RULE)))


def assign_rules(documents: DataFrame, compiled_rules: DataFrame) -> DataFrame:
    """Join documents to their rules and add `rule_status`: 'ok', 'unknown_rule' or 'invalid_rule'."""
    status_sql = "case when areas is not null then 'ok' when problem is null then 'unknown_rule' else 'invalid_rule' end"
    return (
        with_default_rule(documents)
        .join(compiled_rules, "rule_key", "left")
        .withColumn("rule_status", expr(status_sql))
    )
