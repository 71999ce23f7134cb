"""Expressions for building request URLs and record ids."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, expr, lit


def validate_template(template: str, placeholders: Collection[str]) -> None:
    """Raise ``ValueError`` unless every ``{name}`` in the template is one of ``placeholders``."""
    for _, name, format_spec, conversion in Formatter().parse(template):
        if name is not None and (name not in placeholders or format_spec or conversion):
            raise ValueError(
                f"cannot fill {{{name}}} in the URL template; use plain {sorted(placeholders)}"
            )


def fill_template(template: str, columns: Mapping[str, str]) -> Column:
    """Replace each ``{name}`` in the template with the value of ``columns[name]``.

    Values are inserted verbatim: they are not escaped, and placeholders inside them are not expanded.
    """
    validate_template(template, columns)
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if name is not None:
            parts.append(col(columns[name]))
    return concat(*parts)


def record_id(run_at: str, service_id: str) -> Column:
    """Return a deterministic, name-based UUID for a service in a given run.

    Unlike ``uuid()``, it is stable across task retries and replayed runs, which lets a load detect records that
    have already been written.
    """
    digest = f"md5(concat(CAST({run_at} AS STRING), '/', CAST({service_id} AS STRING)))"
    return expr(
        f"regexp_replace({digest}, '(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.{{12}})', '$1-$2-3$3-8$4-$5')"
    )
