"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, inline


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression so it is evaluated once per row. Use in ``select`` or ``withColumn``.

    Predicate pushdown inlines a column's expression into every downstream filter on it. A generator prevents this.
    """
    return explode(array(expr))


def expand_struct_once(struct: Column) -> Column:
    """Expand a struct into one column per field, evaluating it once per row. Use in ``select``."""
    return inline(array(struct))
