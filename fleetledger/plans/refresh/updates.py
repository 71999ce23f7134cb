"""Pure transformations that apply records to the services and history tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fleetledger import schemas
from fleetledger.functions.times import parse_iso
from fleetledger.operators.keyed import lookup_join, split_by_bloom_filter

# Ordering columns that determine the latest value for a service, in order of precedence.
VERSION_FIELDS = {
    "languages": {
        "run_stamp": "STRING",
        "chunk_id": "INT",
        "fetched_at": "TIMESTAMP_NTZ",
        "response_id": "BIGINT",
    },
    "status": {"run_stamp": "STRING", "service_id": "BIGINT", "id": "STRING"},
}
# The update key, using the services table's column names.
SERVICE_KEY = ["application", "service_name", "service_type"]


def version_type(column: str) -> str:
    """Return the DDL type of ``<column>_version``, which identifies the record that supplied the column's value."""
    return f"STRUCT<{', '.join(f'{name}: {dtype}' for name, dtype in VERSION_FIELDS[column].items())}>"


def get_latest_records(records: DataFrame, column: str) -> DataFrame:
    """Return ``column`` and ``<column>_version`` from the latest record for each update key."""
    columns = set(records.columns)
    fields = (
        name if name in columns else f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in VERSION_FIELDS[column].items()
    )
    latest = expr(
        f"max(struct(struct({', '.join(fields)}) AS {column}_version, {column})) AS _newest"
    )
    return (
        records.groupBy(*schemas.UPDATE_KEY)
        .agg(latest)
        .select(*schemas.UPDATE_KEY, "_newest.*")
    )


def apply_records(services: DataFrame, records: DataFrame, column: str) -> DataFrame:
    """Update ``column`` in the services from the latest record for each update key. No rows are inserted.

    ``<column>_version`` identifies that record, ``applied`` flags whether a record was applied, and ``changed`` flags
    whether the value changed. If the services already have a version, older records are ignored, so the result is
    independent of load order.
    """
    version = f"{column}_version"
    latest_records = (
        get_latest_records(records, column)
        .selectExpr(*schemas.UPDATE_KEY, f"struct({version}, {column})")
        .toDF(*SERVICE_KEY, "_newest")
    )

    columns = services.columns
    update_condition = "_newest IS NOT NULL"
    stored_version = "NULL"
    if version in columns:
        update_condition = f"_newest >= struct({version}, {column})"
        stored_version = version
    value_expr = f"IF({update_condition}, _newest.{column}, {column})"
    return lookup_join(services, latest_records, SERVICE_KEY, "left").selectExpr(
        *(
            f"{value_expr} AS {name}" if name == column else name
            for name in columns
            if name != version
        ),
        f"IF({update_condition}, _newest.{version}, {stored_version}) AS {version}",
        f"NOT {value_expr} <=> {column} AS changed",
        f"({update_condition}) IS TRUE AS applied",
    )


def parse_valid_records(records: DataFrame) -> DataFrame:
    """Parse ``date_created`` and drop status records without a valid timestamp."""
    return records.withColumn("date_created", parse_iso("date_created")).filter(
        "date_created IS NOT NULL"
    )


def get_invalid_records(records: DataFrame) -> DataFrame:
    """Return the distinct status records excluded from the history because their timestamp cannot be parsed."""
    return records.filter(parse_iso("date_created").isNull()).distinct()


def to_history_rows(records: DataFrame) -> DataFrame:
    """Convert valid status records to history rows, including ``run_stamp``."""
    return parse_valid_records(records).select(
        "id", "service_id", "status", "date_created", "run_stamp"
    )


def find_existing_ids(records: DataFrame, history: DataFrame) -> DataFrame:
    """Return history ids found in ``records``, plus rare Bloom filter false positives. Other ids are never shuffled."""
    return split_by_bloom_filter(history.select("id"), records, ["id"])[0]


def get_new_history_rows(records: DataFrame, history: DataFrame) -> DataFrame:
    """Return deduplicated history rows for valid records whose ids are not yet in the history."""
    return (
        to_history_rows(records)
        .distinct()
        .join(find_existing_ids(records, history), "id", "left_anti")
    )


def with_history_counts(
    services: DataFrame, history: DataFrame, *aggregates: str
) -> DataFrame:
    """Return the services with ``service_id``, a ``history_rows`` count and any extra SQL aggregates of their history."""
    counts = history.groupBy("service_id").agg(
        *map(expr, ("count(1) AS history_rows", *aggregates))
    )
    return (
        services.withColumnRenamed("id", "service_id")
        .join(counts, "service_id", "left")
        .fillna(0, ["history_rows"])
    )
