"""Arithmetic and formatting for ``TIMESTAMP_NTZ`` columns.

``date_trunc``, ``date_format`` and ``unix_micros`` convert through the session time zone, which shifts timestamps
that fall in a daylight-saving gap. These expressions are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"
_ISO_TIME = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?\z"


def time_literal(ts: datetime) -> Column:
    """Return the datetime as a ``TIMESTAMP_NTZ`` literal."""
    return expr(f"TIMESTAMP_NTZ'{ts.isoformat()}'")


def micros_between(start: str, end: str) -> Column:
    """Return the number of whole microseconds from ``start`` to ``end``."""
    return expr(f"(({end}) - ({start})) DIV {_MICROSECOND}")


def seconds_between(start: str, end: str) -> Column:
    """Return the number of seconds from ``start`` to ``end``, including fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def epoch_micros(ts: str) -> Column:
    """Return microseconds since the Unix epoch."""
    return micros_between(_EPOCH, ts)


def floor_to_minutes(ts: str, minutes: int) -> Column:
    """Round ``ts`` down to the start of its ``minutes``-long bucket within the hour."""
    if minutes < 1 or 60 % minutes:
        raise ValueError(f"an hour cannot be divided into parts of {minutes} minutes")
    midnight = f"CAST(CAST({ts} AS DATE) AS TIMESTAMP_NTZ)"
    return expr(
        f"{midnight} + make_dt_interval(0, hour({ts}), minute({ts}) - minute({ts}) % {minutes})"
    )


def floor_to_hour(ts: str) -> Column:
    """Round ``ts`` down to the start of the hour."""
    return floor_to_minutes(ts, 60)


def format_iso(ts: str) -> Column:
    """Format as ISO 8601, e.g. ``2024-03-01T15:04:12.280000``. Fractional seconds are omitted when zero."""
    text = f"replace(CAST({ts} AS STRING), ' ', 'T')"
    return expr(f"rpad({text}, IF(contains({text}, '.'), 26, 19), '0')")


def parse_iso(text: str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` with optional fractional seconds. Return null for any other input."""
    return expr(
        f"IF({text} RLIKE r'{_ISO_TIME}', TRY_CAST({text} AS TIMESTAMP_NTZ), NULL)"
    )


def format_run_timestamp(ts: str) -> Column:
    """Format as the 14-digit ``yyyyMMddHHmmss`` string that identifies a run."""
    return expr(f"translate(left(CAST({ts} AS STRING), 19), '-: ', '')")
