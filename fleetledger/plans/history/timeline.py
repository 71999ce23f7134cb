"""Read the status history as polls and as observations (one health value per service, environment and timestamp).

Most polls repeat a previously seen status JSON. Where a report allows it, polls are therefore counted or merged by
the raw string first, and only the remaining rows are parsed and exploded by environment.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from fleetledger.functions.evaluation import evaluate_once
from fleetledger.functions.health import is_status_json
from fleetledger.operators.keyed import get_latest_records
from fleetledger.operators.sequences import (
    as_runs,
    premerge_runs,
    merge_runs,
    with_lag_lead,
)
from fleetledger.operators.slicing import Slicing
from fleetledger.sources.tables import read_table

PRODUCTION = "prod"
STAGING = "staging"
HEALTH_STATES = ("healthy", "degraded", "unknown")
# The observations of one service in one environment form a series.
SERIES_KEYS = ["service_id", "environment"]

_IS_KNOWN_HEALTH = "health IN ('healthy', 'degraded')"


def is_valid_poll() -> Column:
    """Check that a history row has a service id and that its status is a JSON object of strings."""
    return col("service_id").isNotNull() & is_status_json("status")


def max_history_timestamp(history_df: DataFrame) -> Column:
    """Return the latest timestamp in the history as a scalar subquery."""
    return history_df.agg(F.max("date_created")).scalar()


def plan_service_slices(history_df: DataFrame) -> Slicing:
    """Compute split points for services whose history is too large for one task."""
    return Slicing.measure(
        history_df.filter("service_id IS NOT NULL"), ["service_id"], ["date_created"]
    )


def extract_polls(history_df: DataFrame) -> DataFrame:
    """Deduplicate valid history rows by service and timestamp, keeping the highest id.

    The result has ``service_id``, ``observed_at``, ``history_id`` and ``status``.
    """
    valid_df = history_df.withColumn("readable", evaluate_once(is_valid_poll())).filter(
        "readable"
    )
    polls_df = valid_df.selectExpr(
        "service_id", "date_created AS observed_at", "id AS history_id", "status"
    )
    return get_latest_records(polls_df, ["service_id", "observed_at"], ["history_id"])


def explode_environments(df: DataFrame) -> DataFrame:
    """Explode ``status`` into one row per ``environment`` with its ``health``. Duplicate keys use the last value."""
    return (
        df.selectExpr("*", "from_json(status, 'MAP<STRING, STRING>') AS _pairs")
        .selectExpr(
            "*",
            "reverse(map_keys(_pairs)) AS _names",
            "reverse(map_values(_pairs)) AS _words",
        )
        .selectExpr("*", "explode(array_distinct(_names)) AS environment")
        .selectExpr(
            "* EXCEPT (status, _pairs, _names, _words)",
            "element_at(_words, CAST(array_position(_names, environment) AS INT)) AS health",
        )
    )


@dataclass(frozen=True)
class Timeline:
    """A status history partitioned for per-series processing, with the filters to apply to its observations.

    The history is shuffled once, by service, and every later step reuses that partitioning. Only skewed services, with
    too many rows for one task, are processed separately and split into time slices.
    """

    history: DataFrame
    slicing: Slicing
    conditions: tuple[Column, ...] = ()
    three_classes: bool = False

    @classmethod
    def of(cls, history_df: DataFrame) -> Timeline:
        """Build a timeline from a status history DataFrame."""
        return cls(
            history_df.filter("service_id IS NOT NULL"), plan_service_slices(history_df)
        )

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Timeline:
        """Build a timeline from the status history table in ``data_dir``."""
        return cls.of(read_table(spark, data_dir, "status_history"))

    def each(self, transform: Callable[[Timeline], DataFrame]) -> DataFrame:
        """Apply a per-service transform to non-skewed and skewed services with separate plans, and union the results."""
        if not self.slicing.crowded:
            return transform(self)
        non_skewed = replace(
            self,
            history=self.slicing.ordinary_rows(self.history),
            slicing=Slicing(self.slicing.keys),
        )
        return transform(non_skewed).unionByName(
            transform(replace(self, history=self.slicing.crowded_rows(self.history)))
        )

    @property
    def polls(self) -> DataFrame:
        """The ``service_id``, ``observed_at`` and ``status`` of every poll."""
        return extract_polls(self.slicing.gather(self.history)).drop("history_id")

    def known(self) -> Timeline:
        """Filter to ``healthy`` and ``degraded`` observations, so that unknown health never starts or ends a run."""
        return replace(self, conditions=(*self.conditions, expr(_IS_KNOWN_HEALTH)))

    def within(self, *environments: str) -> Timeline:
        """Filter to observations in the given environments."""
        return replace(
            self, conditions=(*self.conditions, col("environment").isin(*environments))
        )

    def in_three_classes(self) -> Timeline:
        """Map every health value other than ``healthy`` and ``degraded`` to ``unknown``."""
        return replace(self, three_classes=True)

    def observed(self, df: DataFrame) -> DataFrame:
        """Explode polls, or groups of polls sharing a ``status``, into observations matching this timeline's filters."""
        observations_df = explode_environments(df)
        for condition in self.conditions:
            observations_df = observations_df.filter(condition)
        if self.three_classes:
            return observations_df.withColumn(
                "health", expr(f"IF({_IS_KNOWN_HEALTH}, health, 'unknown')")
            )
        return observations_df

    def with_neighbours(self, **offsets: tuple[str, int]) -> DataFrame:
        """Return the observations with lag/lead columns computed per series; see ``with_lag_lead``."""
        return self.each(
            lambda timeline: with_lag_lead(
                timeline.observed(timeline.polls),
                SERIES_KEYS,
                ["observed_at"],
                timeline.slicing,
                **offsets,
            )
        )

    def stretches(self, opening: int = 1) -> DataFrame:
        """Return partially merged runs of equal health in each series; see ``premerge_runs``."""
        runs_df = as_runs(self.polls, "observed_at")
        return self.observed(
            premerge_runs(runs_df, ["service_id"], "status", self.slicing, opening)
        )

    def periods(self) -> DataFrame:
        """Return one row per maximal run of unchanged health in a series; see ``merge_runs`` for the columns."""
        return self.each(
            lambda timeline: merge_runs(
                timeline.stretches(), SERIES_KEYS, "health", timeline.slicing
            )
        )

    def incidents(self) -> DataFrame:
        """Return one row per run of degraded observations. An incident stays open until the next healthy observation."""
        return (
            self.known()
            .periods()
            .filter("health = 'degraded'")
            .selectExpr(
                *SERIES_KEYS,
                "first_at AS started_at",
                "next_at AS ended_at",
                "last_at AS last_degraded_at",
                "length AS degraded_observations",
            )
        )

    def degraded_counts(self) -> DataFrame:
        """Count the ``observations`` with known health in each series, and how many of them are ``degraded``."""
        counts_df = self.known().observed(
            self.polls.groupBy("service_id", "status").count()
        )
        return counts_df.groupBy(*SERIES_KEYS).agg(
            expr("sum(count) AS observations"), sum_health_counts("degraded")
        )


def sum_health_counts(health: str) -> Column:
    """Return an aggregate that sums ``count`` over rows with the given health, aliased to that health value."""
    return expr(f"sum(IF(health = '{health}', count, 0)) AS {health}")
