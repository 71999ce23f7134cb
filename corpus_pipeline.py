"""Build a training mix from raw documents: quality filtering, deduplication, decontamination, PII redaction, mixing.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of auxiliary tables, and processes the
full output of the previous stage. Columns outside the ``documents`` schema are dropped regardless of name. Texts are
never truncated, nulls in ``lang``, ``source`` and ``n_chars`` pass through, and empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_DIR OUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when, xxhash64

from fleetledger.llm.decontamination import drop_contaminated
from fleetledger.llm.mixing import repeat_by_epoch
from fleetledger.llm.pii import redact_personal_data
from fleetledger.llm.quality import profile_documents
from fleetledger.llm.queries import (
    MAX_BIT_DISTANCE,
    SHINGLE_WORDS,
    plan_source_mix,
    train_quality,
)
from fleetledger.llm.simhash import drop_near_duplicates
from fleetledger.llm.tables import read_corpus_table
from fleetledger.session import build_session
from fleetledger.sources.scratch import resolve_work_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with the quality classifier, dropping null and empty texts too. Duplicate rows get the same decision."""
    docs = docs.select(COLUMNS)
    return train_quality(spark, profile_documents(docs), sf_dir).accepted(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster: the smallest id, nulls last. Texts without words form one cluster."""
    return drop_near_duplicates(docs.select(COLUMNS), SHINGLE_WORDS, MAX_BIT_DISTANCE)


def drop_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark passage. Null or empty texts and uncontaminated duplicates are kept."""
    return drop_contaminated(
        docs.select(COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars`` for modified texts. No rows are dropped."""
    redacted_df = redact_personal_data(
        docs.select(*COLUMNS, xxhash64("text").alias("before"))
    )
    n_chars = when(xxhash64("text") == col("before"), col("n_chars")).otherwise(
        length("text")
    )
    return redacted_df.withColumn("n_chars", n_chars).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit each document once per ``epoch`` that samples it, with its word count as ``size``. Drop zero-word texts."""
    return repeat_by_epoch(plan_source_mix(docs.select(COLUMNS))).select(
        *COLUMNS, "size", "epoch"
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_copies),
    ("personal_data", redact_documents),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each writes to a new directory under ``out_dir``, which the next one reads."""
    work_dir = resolve_work_dir(spark, out_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{work_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{work_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data_dir", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("out_dir", help="new folder for the result of every stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.out_dir)
