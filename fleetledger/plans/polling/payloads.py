"""Validate and profile response payloads from the language and health APIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from fleetledger.functions.evaluation import evaluate_once
from fleetledger.functions.health import parse_health_response
from fleetledger.functions.languages import quarantine_reason
from fleetledger.operators.json_shapes import skeleton, with_paths
from fleetledger.operators.keyed import deduplicate_by_key
from fleetledger.plans.polling.logs import both_logs
from fleetledger.session import with_settings
from fleetledger.sources.files import Folder, unique_name
from fleetledger.sources.published import PublishedTable
from fleetledger.sources.scratch import resolve_work_dir
from fleetledger.sources.tables import read_table

# In a partitioned write, each task first sorts its rows by partition unless it may open more writers than there are
# partitions. With one writer open for each of the two verdicts, response bodies are streamed without a sort.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def payload_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split deduplicated responses into passed and quarantined tables, and return the quarantined rows with reasons.

    Both tables come from a single write, so each body is parsed once and each response ends up in exactly one table.
    """
    out_dir = resolve_work_dir(spark, out_dir)
    reason = when(col("source") == "languages", quarantine_reason()).otherwise(
        parse_health_response()["problem"]
    )
    responses_df = both_logs(with_settings(spark, _UNSORTED_WRITE_CONF), data_dir)
    validated_df = deduplicate_by_key(
        responses_df, ["source", "response_id"]
    ).withColumn("reason", evaluate_once(reason))
    output_folder = Folder(spark, f"{out_dir}/checked_responses/{unique_name()}")
    verdicts_df = validated_df.withColumn(
        "verdict", expr("IF(reason IS NULL, 'passed', 'quarantined')")
    )
    verdicts_df.write.parquet(output_folder.path, partitionBy="verdict")

    def publish_partition(verdict: str) -> DataFrame:
        table = PublishedTable(
            spark, f"{out_dir}/{verdict}_responses", validated_df.schema
        )
        partition = f"verdict={verdict}"
        table.replace_with_files(
            f"{output_folder.path}/{partition}"
            if output_folder.has(partition)
            else None
        )
        return table.read()

    publish_partition("passed")
    return publish_partition("quarantined").select(
        "source", "response_id", "run_at", "reason", "body"
    )


def health_payload_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile JSON paths and value types in health payloads, with their first and last runs, to detect schema drift."""
    successful_df = read_table(spark, data_dir, "health_responses").filter(
        "status_code = 200"
    )
    shapes_df = (
        deduplicate_by_key(
            successful_df.select("response_id", "run_at", "body"), ["response_id"]
        )
        .groupBy(skeleton("body").alias("shape"))
        .agg(
            expr("count(1) AS responses"),
            expr("min(run_at) AS first_run"),
            expr("max(run_at) AS last_run"),
        )
    )
    return (
        with_paths(shapes_df, "shape")
        .groupBy("path", "kind")
        .agg(
            expr("sum(responses) AS responses"),
            expr("sum(responses * occurrences) AS occurrences"),
            expr("min(first_run) AS first_run"),
            expr("max(last_run) AS last_run"),
        )
    )
