"""Queries that run each corpus operator on its full table with production settings. All take ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from fleetledger.llm import mixing, quality, warc
from fleetledger.llm.decontamination import find_benchmark_copies
from fleetledger.llm.embedding_dedup import cluster_embeddings
from fleetledger.llm.language_id import identify_languages, train_language_model
from fleetledger.llm.licenses import scan_licenses
from fleetledger.llm.pii import find_personal_data
from fleetledger.llm.simhash import near_duplicates
from fleetledger.llm.suffix_dedup import remove_duplicate_substrings
from fleetledger.llm.tables import read_corpus_table
from fleetledger.sources.scratch import resolve_work_dir

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
SOURCE_WEIGHTS = (1, 2, 3)

_COUNTED_KINDS = ("email", "ip", "card", "phone")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. Null IDs return null and are excluded from training sets."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def _in_quality_holdout() -> Column:
    return _in_fold(2, 4)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's neighbour count, cluster and keep flag at a cosine similarity threshold of 0.95."""
    return cluster_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of at least 50 bytes and return each document's removal counts and remaining-text hash."""
    return remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents"), length=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(removed) AS BIGINT) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a hash of its email, IP address, card and phone spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("personal_spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in _COUNTED_KINDS
        ),
        sha2(format_spans(filter_spans(*_COUNTED_KINDS)), 256).alias("base_sha256"),
        format_spans("personal_spans").alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and language mixture, holding out 20% of documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_holdout = _in_fold(0, 5)
    predictions = identify_languages(
        docs.select("doc_id", "text"), train_language_model(docs.filter(~is_holdout))
    )
    mixture = transform(
        "languages", lambda entry: format_string("%s:%.3f", entry.lang, entry.share)
    )
    return predictions.select(
        "doc_id",
        is_holdout.alias("held_out"),
        "lang_pred",
        "score",
        array_join(mixture, ",").alias("mixture"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over four-word shingles and its near-duplicate group (Hamming distance <= 4)."""
    grouped = near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return grouped.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def plan_source_mix(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Plan a mix matching the input's word count, with round-robin source weights 1, 2, 3 and at most three epochs."""
    return mixing.plan_mix(
        docs,
        mixing.cycled_weights(docs, SOURCE_WEIGHTS),
        size=mixing.word_count(docs["text"]),
        quality=mixing.plain_text_score(docs["text"]),
        identity=["doc_id", "text"],
        keep=keep,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    plan = plan_source_mix(
        read_corpus_table(spark, data_dir, "documents"), keep=["doc_id", "source"]
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licences, their most restrictive terms and the offsets of the notices."""
    notices = transform(
        "notices",
        lambda notice: concat_ws(
            ":", notice.license, notice.rule, notice.start, notice.end
        ),
    )
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        size("licenses").cast("bigint").alias("n_licenses"),
        array_join("licenses", ",").alias("licenses"),
        "terms",
        array_join(notices, ",").alias("notices"),
    )


def train_quality(
    spark: SparkSession, profiles: DataFrame, data_dir: str
) -> quality.QualityClassifier:
    """Train a quality classifier on the given profiles, excluding labels in the 25% holdout set."""
    return quality.train_on_labels(
        profiles,
        read_corpus_table(spark, data_dir, "labels").filter(~_in_quality_holdout()),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets the acceptance threshold of 0.7."""
    profiles = quality.profile_documents(
        read_corpus_table(spark, data_dir, "documents")
    )
    classifier = train_quality(spark, profiles, data_dir)
    score = classifier.score(col("features"))
    scored = profiles.select(
        "doc_id", _in_quality_holdout().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= classifier.pass_mark).cast("int")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to seekable WARC files, then read them back and return each page's record metadata."""
    work_dir = resolve_work_dir(spark, out_dir)
    warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"),
        f"{work_dir}/streams",
        min_revisit_bytes=1000,
    )
    warc.normalise_archives(spark, f"{work_dir}/streams", f"{work_dir}/archives")
    records = warc.read_records(warc.read_index(spark, f"{work_dir}/archives"))
    return warc.resolve_revisits(records).selectExpr(
        "CAST(page_id AS BIGINT) AS page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "CAST(refers_to AS BIGINT) AS refers_to",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and minimum edit distance."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_copies(docs.select("doc_id", "text"), benchmark).selectExpr(
        "doc_id",
        "size(benchmark_copies) > 0 AS contaminated",
        "CAST(size(benchmark_copies) AS BIGINT) AS n_items",
        "array_join(CAST(benchmark_copies.item_id AS ARRAY<STRING>), ',') AS item_ids",
        "array_min(benchmark_copies.edits) AS fewest_edits",
    )


QUERIES = {
    query.__name__: query
    for query in (
        embedding_near_duplicates,
        repeated_passages,
        personal_data,
        document_languages,
        simhash_groups,
        source_mix,
        document_licenses,
        quality_scores,
        archived_pages,
        benchmark_contamination,
    )
}
