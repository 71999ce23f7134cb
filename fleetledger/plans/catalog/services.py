"""Join services to their labels and build the catalog used by both refresh jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetledger.operators.keyed import lookup_join
from fleetledger.sources.files import fingerprint_paths
from fleetledger.sources.tables import read_table, table_folders

CATALOG_COLUMNS = [
    "application",
    "application_id",
    "service_id",
    "service_name",
    "service_type",
    "service_type_id",
]
IN_CATALOG = (
    "service_name IS NOT NULL AND application IS NOT NULL AND service_type IS NOT NULL"
)

_CATALOG_TABLES = ("services", "applications", "service_types")


def rename_id_columns(services_df: DataFrame) -> DataFrame:
    """Rename the three id columns of the services table to the names used elsewhere in the project."""
    return services_df.withColumnsRenamed(
        {
            "id": "service_id",
            "application": "application_id",
            "service_type": "service_type_id",
        }
    )


def join_applications(
    services_df: DataFrame, applications_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the ``application`` label and the ``application_listed`` flag, which is null for unmatched ids."""
    labels_df = applications_df.selectExpr(
        "id AS application_id", "application", "true AS application_listed"
    )
    return lookup_join(services_df, labels_df, ["application_id"], how)


def join_service_types(
    services_df: DataFrame, service_types_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the ``service_type`` label and the ``type_listed`` flag, which is null for unmatched ids."""
    labels_df = service_types_df.selectExpr(
        "id AS service_type_id", "service_type", "true AS type_listed"
    )
    return lookup_join(services_df, labels_df, ["service_type_id"], how)


def join_service_labels(
    services_df: DataFrame,
    applications_df: DataFrame,
    service_types_df: DataFrame,
    how: str = "left",
) -> DataFrame:
    """Add application and type labels to services. ``how="full"`` also emits a row per unused application or type."""
    return join_service_types(
        join_applications(rename_id_columns(services_df), applications_df, how),
        service_types_df,
        how,
    )


def filter_catalog_services(labelled_df: DataFrame) -> DataFrame:
    """Filter to services that can be requested: name and both labels must be non-null, but may be empty."""
    return labelled_df.filter(IN_CATALOG).select(*CATALOG_COLUMNS)


def build_catalog(table_reader: Callable[[str], DataFrame]) -> DataFrame:
    """Build the catalog, using ``table_reader`` to load each source table by name."""
    return filter_catalog_services(
        join_service_labels(*map(table_reader, _CATALOG_TABLES))
    )


def read_labelled_services(
    spark: SparkSession, data_dir: str, how: str = "left"
) -> DataFrame:
    """Read the catalog's source tables from ``data_dir`` and apply ``join_service_labels``."""
    return join_service_labels(
        *(read_table(spark, data_dir, name) for name in _CATALOG_TABLES), how
    )


def service_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every service that can be refreshed, with the ids and labels of its application and type."""
    return filter_catalog_services(read_labelled_services(spark, data_dir))


def catalog_signature(spark: SparkSession, data_dir: str) -> str:
    """Return a fingerprint that changes whenever the files of the catalog's source tables change."""
    return fingerprint_paths(
        spark,
        [
            path
            for name in _CATALOG_TABLES
            for path in table_folders(spark, data_dir, name)
        ],
    )


def service_owners(services_df: DataFrame) -> DataFrame:
    """Return ``service_id`` and ``application_id`` for services with a non-null application."""
    return services_df.filter("application IS NOT NULL").selectExpr(
        "id AS service_id", "application AS application_id"
    )
