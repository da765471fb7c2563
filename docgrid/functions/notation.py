"""Parsing and formatting for Brazilian numbers and dates. Parsing is strict: invalid values become null."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, regexp_substr, replace, translate

from docgrid.functions.text import trimmed

_YEAR = "(?:19[0-9]{2}|20[0-9]{2}|2100)"


def _full_match_or_null(text: Column, pattern: str) -> Column:
    """Return the text if it fully matches the pattern, otherwise null."""
    return regexp_substr(text, lit(rf"\A(?:{pattern})\z"))


def _strip_thousands_separators(text: Column | str) -> Column:
    return replace(trimmed(text), lit("."))


def read_amount(text: Column | str) -> Column:
    """Parse an amount as a decimal, e.g. '1.234,5' becomes 1234.50."""
    digits = _full_match_or_null(
        _strip_thousands_separators(text), "-?[0-9]{1,13}(?:,[0-9]{1,2})?"
    )
    return replace(digits, lit(","), lit(".")).try_cast("decimal(15,2)")


def read_quantity(text: Column | str) -> Column:
    """Parse a quantity as an integer, e.g. '1.350' becomes 1350."""
    return _full_match_or_null(
        _strip_thousands_separators(text), "-?[0-9]{1,9}"
    ).try_cast("bigint")


def read_date(text: Column | str) -> Column:
    """Parse a date such as '28/06/2024' or '28062024', accepting years from 1900 to 2100."""
    digits = _full_match_or_null(
        trimmed(text), "(?:[0-9]{2}/[0-9]{2}/|[0-9]{4})" + _YEAR
    )
    return regexp_replace(digits, "(..)/?(..)/?(....)", "$3-$2-$1").try_cast("date")


def format_amount(amount: Column) -> Column:
    """Format an amount with a decimal comma and no thousands separators, e.g. '-1234,50'."""
    return translate(amount.cast("string"), ".", ",")
