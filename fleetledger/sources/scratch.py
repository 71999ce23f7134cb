"""Persist intermediate results to the shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from fleetledger.sources.files import unique_name

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_checkpoint_dir_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory configured in ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory that is removed at exit.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    with _checkpoint_dir_lock:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(
                configured_dir or _create_local_checkpoint_dir(context.master)
            )
    return configured_dir or context.getCheckpointDir()


def _create_local_checkpoint_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="fleetledger-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def resolve_work_dir(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return ``out_dir`` if given, otherwise a unique path under the checkpoint directory."""
    return out_dir or f"{get_checkpoint_dir(spark)}/fleetledger-{unique_name()}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory, truncating its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Run ``checkpoint`` and compute the SQL aggregates in the same pass."""
    observed, observation = observe_metrics(rows, **aggregates)
    return checkpoint(observed), observation.get


def materialize(rows: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but via Parquet files. Use it in loops and for tables that may be small enough to broadcast.

    A checkpoint inherits its plan's size estimate, which each join in a loop inflates. Files report their actual size.
    """
    spark = rows.sparkSession
    path = resolve_work_dir(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Run ``materialize`` and compute the SQL aggregates in the same pass."""
    observed, observation = observe_metrics(rows, **aggregates)
    return materialize(observed), observation.get


def observe_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, Observation]:
    """Return the observed DataFrame and an ``Observation`` that holds the SQL aggregates after an action runs."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(expr(f"{sql} AS {name}") for name, sql in aggregates.items())
        ),
        observation,
    )
