"""Resolve a folder's tables by name, whether they are plain Parquet files or were published by a job.

An input folder contains one ``<name>.parquet`` file or folder per table. A job's output folder contains the tables that
the job changed, as published tables, and records the source folder for all others. Every report can run on either.
"""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetledger import schemas
from fleetledger.sources.files import Folder, Journal
from fleetledger.sources.published import PublishedTable


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in an input folder."""
    return f"{data_dir}/{name}.parquet"


def register_source(spark: SparkSession, out_dir: str, data_dir: str | None) -> None:
    """Register ``out_dir`` as an output folder. Unpublished tables come from ``data_dir``, or are empty without it."""
    data_dir = data_dir and Folder(spark, data_dir).qualified()
    if Folder(spark, out_dir).qualified() in _resolve_source_chain(spark, data_dir):
        raise ValueError(f"{out_dir} cannot be both an input and the output folder")
    journal = Journal(spark, f"{out_dir}/_sources")
    entry = {"data_dir": data_dir}
    version, latest_entry = journal.newest()
    if latest_entry != entry:
        # Concurrent jobs on the same folder register the same source, so a write conflict is safe to ignore.
        with suppress(FileExistsError):
            journal.add(version + 1, entry)


def _resolve_source_chain(spark: SparkSession, folder: str | None) -> list[str | None]:
    """Return the folder followed by its upstream source folders, nearest first."""
    chain = [folder]
    while chain[-1] and (
        latest_entry := Journal(spark, f"{chain[-1]}/_sources").newest()[1]
    ):
        chain.append(latest_entry["data_dir"])
    return chain


def locate_table(
    spark: SparkSession, data_dir: str | None, name: str
) -> tuple[list[PublishedTable], list[str]]:
    """Return the matching published tables in the source chain, newest first, and the original input path, if any."""
    *output_dirs, input_dir = _resolve_source_chain(spark, data_dir)
    published = [
        table
        for folder in output_dirs
        if (table := PublishedTable.find(spark, f"{folder}/{name}"))
    ]
    return published, [table_path(input_dir, name)] if input_dir else []


def table_folders(spark: SparkSession, data_dir: str | None, name: str) -> list[str]:
    """Return the Parquet files and folders for the current version of the table."""
    published, input_paths = locate_table(spark, data_dir, name)
    return published[0].folders() if published else input_paths


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids an inference job and preserves an empty table's columns."""
    published, input_paths = locate_table(spark, data_dir, name)
    if published:
        return (
            published[0].read().select(*StructType.fromDDL(schemas.TABLES[name]).names)
        )
    return spark.read.schema(schemas.TABLES[name]).parquet(*input_paths)
