"""Deployment environments, in the order they appear in the status JSON."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, explode, expr

from fleetledger.functions.json_text import to_ascii_json_string
from fleetledger.sources.tables import read_table


@dataclass(frozen=True)
class Environments:
    """Each distinct ``environment`` with its first list position (``place``); ordered by name if positions are null.

    The list is kept as a DataFrame and can be any length. Every status JSON already contains all environments, so the
    list can always be collected into a single value.
    """

    places: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> Environments:
        """Build from the distinct non-null environments in ``df``."""
        return cls(
            df.filter("environment IS NOT NULL")
            .groupBy("environment")
            .agg(expr("min(env_pos) AS place"))
        )

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Environments:
        """Read the environments table from ``data_dir``."""
        return cls.of(read_table(spark, data_dir, "environments"))

    def count(self) -> Column:
        """Return the number of environments as a scalar subquery."""
        return self.places.agg(F.count("*")).scalar()

    def each(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per ``environment``, without shuffling ``df``."""
        with_environments_df = df.withColumn(
            "environment", self.places.agg(collect_list("environment")).scalar()
        )
        return with_environments_df.withColumn("environment", explode("environment"))

    def among(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``environment`` is in the list."""
        return df.join(self.places.select("environment"), "environment", "left_semi")

    def with_status(self, df: DataFrame) -> DataFrame:
        """Add ``status`` in its storage format: compact lowercase JSON with one key per environment, in order.

        The ``healths`` column maps environment to health. Environments missing from the map default to ``unknown``, as
        do all environments if the map is null.
        """
        keys_expr = f"sort_array(collect_list(struct(place, environment, lower({to_ascii_json_string('environment')}) AS key)))"
        entry_expr = (
            """concat(_one.key, ':"', nvl(healths[_one.environment], 'unknown'), '"')"""
        )
        status_json = expr(
            f"concat('{{', array_join(transform(status, _one -> {entry_expr}), ','), '}}')"
        )
        return df.withColumn(
            "status", self.places.agg(expr(keys_expr)).scalar()
        ).withColumn("status", status_json)
