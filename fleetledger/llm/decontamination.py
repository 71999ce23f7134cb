"""Detect benchmark contamination with fuzzy matching that tolerates changes in case, punctuation and minor edits.

Benchmark items are split into overlapping passages so that partial copies are detected too. Passages are grouped into
excerpts of 12 and broadcast to the tasks that scan the corpus in place (see ``passage_index``). A benchmark too large
for one broadcast is searched in multiple passes, which materialize only their matches, keyed by text digest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    get,
    pmod,
    sha2,
    xxhash64,
)

from fleetledger.functions.evaluation import evaluate_once
from fleetledger.llm.columns import placeholder_column_names
from fleetledger.llm.passage_index import (
    Normaliser,
    PassageIndex,
    passage_start_offsets,
)
from fleetledger.llm.texts import map_texts
from fleetledger.operators.keyed import sparse_lookup_join
from fleetledger.sources.scratch import materialize, materialize_with_metrics

PASSAGES_PER_EXCERPT = 12

_MATCHES = pa.list_(pa.struct({"item_id": pa.int64(), "edits": pa.int32()}))


@dataclass(frozen=True)
class MatchTolerance:
    """Fuzzy matching thresholds. Lengths are in characters, after texts are normalised to lowercase words.

    Each item is split into passages of ``passage_chars`` with a stride of a quarter of that; by default, any copied
    span of about 12 words contains a full passage. A shorter item is a single passage, and items under ``min_chars``
    are ignored as too short to indicate contamination. A match may differ from its passage by ``error_rate`` edits per
    character, capped so that at least one q-gram is guaranteed to match exactly.
    """

    passage_chars: int = 64
    min_chars: int = 24
    error_rate: float = 0.1
    q: int = 8

    def __post_init__(self):
        if (
            not 1 <= self.q <= self.min_chars <= self.passage_chars
            or not 0 <= self.error_rate < 1 / self.q
        ):
            raise ValueError(
                f"need 1 <= q <= min_chars <= passage_chars and an error rate below 1 / q, not {self}"
            )

    @property
    def stride(self) -> int:
        """Number of characters between the starts of consecutive passages."""
        return max(1, self.passage_chars // 4)


def find_benchmark_copies(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    *,
    text_column: str = "text",
    excerpts_per_pass: int = 12_000,
) -> DataFrame:
    """Add a ``benchmark_copies`` column listing each matched ``item_id`` and its minimum edit distance, ``edits``.

    ``benchmark`` has an integer ``item_id`` and a ``text``. About ``excerpts_per_pass`` of its excerpts are broadcast
    at a time. Null and empty texts never match, on either side, and texts are never truncated. Duplicate items count
    once, and an item without an id is reported as null. Rows are evaluated independently, so duplicate rows and empty
    tables pass through. An existing ``benchmark_copies`` column is replaced.
    """
    excerpts_df, metrics = materialize_with_metrics(
        _split_into_excerpts(benchmark, tolerance), size="count(1)"
    )
    num_passes = max(1, math.ceil(metrics["size"] / excerpts_per_pass))

    def broadcast_shard(shard_id: int) -> Broadcast:
        shard_df = excerpts_df.filter(
            pmod(xxhash64("item_id", "excerpt"), num_passes) == shard_id
        )
        return docs.sparkSession.sparkContext.broadcast(shard_df.toArrow())

    docs = docs.drop("benchmark_copies")
    placeholders = placeholder_column_names(docs)
    text = col("text")
    df = (
        docs.select("*", docs[text_column])
        .toDF(*placeholders, "text")
        .withColumn("digest", sha2(text, 256))
    )
    matches = _find_passage_matches(text, broadcast_shard(0), tolerance)
    if num_passes > 1:
        other_matches_df = _materialise_matches(
            df, map(broadcast_shard, range(1, num_passes)), tolerance
        )
        df = sparse_lookup_join(df, other_matches_df, ["digest"])
        matches = concat(matches, coalesce("matches", array()))
    copies = col("copies")
    best_matches = F.filter(
        copies,
        lambda x, i: (i == 0) | ~x.item_id.eqNullSafe(get(copies, i - 1).item_id),
    )
    annotated_df = df.select(
        *placeholders, evaluate_once(array_sort(matches)).alias("copies")
    )
    return annotated_df.select(*placeholders, best_matches).toDF(
        *docs.columns, "benchmark_copies"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    *,
    text_column: str = "text",
) -> DataFrame:
    """Drop documents flagged by ``find_benchmark_copies``, preserving all input columns regardless of name."""
    placeholders = placeholder_column_names(docs)
    text_placeholder = placeholders[docs.columns.index(text_column)]
    annotated_df = find_benchmark_copies(
        docs.toDF(*placeholders), benchmark, tolerance, text_column=text_placeholder
    )
    return (
        annotated_df.filter("size(benchmark_copies) = 0")
        .select(*placeholders)
        .toDF(*docs.columns)
    )


def _split_into_excerpts(benchmark: DataFrame, tolerance: MatchTolerance) -> DataFrame:
    """Split benchmark items into bounded-length excerpts, each covering a group of consecutive passages."""

    def split_text(text: str) -> list[str]:
        if len(text) < tolerance.min_chars:
            return []
        starts = passage_start_offsets(
            len(text), tolerance.passage_chars, tolerance.stride
        )
        return [
            text[group[0] : group[-1] + tolerance.passage_chars]
            for group in batched(starts, PASSAGES_PER_EXCERPT)
        ]

    def split_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        normalise = Normaliser()
        for texts in batches:
            normalised = (
                code_points.tobytes().decode("utf-32-le").strip()
                for code_points in normalise(texts)
            )
            yield pa.array(map(split_text, normalised), pa.list_(pa.string()))

    excerpt = explode(
        map_texts(benchmark["text"], pa.list_(pa.string()), split_batches)
    )
    return benchmark.select(
        benchmark["item_id"].cast("bigint"), excerpt.alias("excerpt")
    ).distinct()


def _materialise_matches(
    df: DataFrame, shards: Iterator[Broadcast], tolerance: MatchTolerance
) -> DataFrame:
    """Materialize the ``matches`` for each ``digest`` that has any. Executors hold one benchmark shard at a time."""
    match_dfs = []
    for shard in shards:
        annotated_df = df.select(
            "digest",
            evaluate_once(_find_passage_matches(col("text"), shard, tolerance)).alias(
                "matches"
            ),
        )
        match_dfs.append(
            materialize(
                annotated_df.select("digest", explode("matches").alias("match"))
            )
        )
        shard.destroy()
    return materialize(
        reduce(DataFrame.union, match_dfs)
        .groupBy("digest")
        .agg(collect_set("match").alias("matches"))
    )


def _find_passage_matches(
    text: Column, shard: Broadcast, tolerance: MatchTolerance
) -> Column:
    def search_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        item_ids = shard.value["item_id"].to_pylist()
        normalise = Normaliser()
        index_params = (
            tolerance.passage_chars,
            tolerance.stride,
            tolerance.error_rate,
            tolerance.q,
        )
        index = (
            PassageIndex(shard.value["excerpt"].combine_chunks(), *index_params)
            if item_ids
            else None
        )
        for texts in batches:
            min_edits = [{} for _ in texts]
            for text_idx, excerpt_idx, edits in (
                index.matches(normalise(texts)) if index else ()
            ):
                min_edits[text_idx][item_ids[excerpt_idx]] = min(
                    edits, min_edits[text_idx].get(item_ids[excerpt_idx], edits)
                )
            yield pa.array(
                [list(edits_by_item.items()) for edits_by_item in min_edits], _MATCHES
            )

    return map_texts(text, _MATCHES, search_batches)
