"""Helpers for passing input columns through an operator without name collisions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from fleetledger.functions.evaluation import expand_struct_once


def placeholder_column_names(df: DataFrame) -> list[str]:
    """Return a simple, unique placeholder name for each column that does not collide with internal columns."""
    return [f"c{i}" for i in range(len(df.columns))]


def with_struct_fields(
    df: DataFrame, struct: Column, fields: Sequence[str]
) -> DataFrame:
    """Append the struct's ``fields`` as top-level columns, replacing existing columns with the same names."""
    return df.drop(*fields).select("*", expand_struct_once(struct))
