"""Schemas and reader for the corpus tables, stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetledger.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT",
    "pages": "page_id BIGINT, url STRING, html STRING",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema. Single-precision embeddings are widened to double on read."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
