"""Helpers to avoid repeated evaluation of an expression."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode_outer


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a single-row generator so it is evaluated only once.

    The optimiser inlines an ordinary expression into every filter and aggregate that uses it.
    A generator is not inlined and still takes part in whole-stage code generation.
    """
    return explode_outer(array(expr))
