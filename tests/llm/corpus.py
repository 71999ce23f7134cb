"""Synthetic documents and helpers for testing the corpus operators."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Hashable, Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetledger.definitions import get_sql_definition
from fleetledger.llm.tables import SCHEMAS

TEXTS_SCHEMA = "doc_id BIGINT, text STRING"
# Names that collide with the operators' internal columns, plus dotted and duplicate names.
CONFLICTING_COLUMNS = "id node root block digest row origin features c0 c1 _key_hash weight a.b twice twice".split()

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wa xe yo zu chi".split()


def generate_text(
    seed: int, num_words: int, syllables: Sequence[str] = _SYLLABLES
) -> str:
    """Generate sentences of synthetic words. Texts from different seeds have no passages in common."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", ",", "."]) for word in words
    )


def create_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = TEXTS_SCHEMA,
    partitions: int = 3,
) -> DataFrame:
    """Create a DataFrame from ``rows`` with the given number of partitions."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema).repartition(partitions)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns whose names could cause collisions or resolution errors in an operator."""
    return df.select(
        "*",
        *(lit("extra").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, optionally selecting only ``columns``."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run the query's SQL definition in DuckDB against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(get_sql_definition(query_name)).to_arrow_table()
