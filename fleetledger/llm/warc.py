"""Write pages as WARC archives, make archives seekable, and read records by index.

An archive compressed as a single gzip stream, as produced by Spark's writer and ``gzip``, is not splittable: one task
must read it from the start. ``normalise_archives`` decompresses it once, rewrites each record as a separate gzip member
and stores the offsets in a sidecar index. Any number of tasks can then read the same file, and filtering the index
skips records without reading them.

Tasks stream files through ``pyarrow.fs``, so archives must be on storage it can access: a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import hashlib
import io
import itertools
import json
import string
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    floor,
    left,
    lit,
    md5,
    octet_length,
    regexp_replace,
    replace,
    sha1,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fleetledger.llm.warc_records import (
    GZIP_FORMAT,
    RECORD_END,
    RecordHeader,
    MalformedArchiveError,
    copy_as_gzip_members,
    extract_payload,
)
from fleetledger.operators.keyed import lookup_join, sparse_lookup_join
from fleetledger.sources.files import Folder, unique_name
from fleetledger.sources.scratch import materialize

INDEX_SUFFIX = ".index.jsonl"

# Maps column names to WARC header fields. Page-ID is a custom field.
_HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "url": "WARC-Target-URI",
    "captured_at": "WARC-Date",
    "stated_digest": "WARC-Payload-Digest",
    "refers_to_record": "WARC-Refers-To",
    "page_id": "Page-ID",
}
_INDEXED_FIELDS = ("record_type", "record_id", "url")
_INDEX_SCHEMA = pa.schema(
    {"offset": pa.int64(), "length": pa.int64()}
    | dict.fromkeys(_INDEXED_FIELDS, pa.string())
)
_RECORD_SCHEMA = pa.schema(
    {"archive": pa.string(), "offset": pa.int64()}
    | dict.fromkeys(_HEADER_FIELDS, pa.string())
    | {"payload": pa.binary()}
)
_MANIFEST_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "archive": pa.string(),
        "n_records": pa.int64(),
        "n_bytes": pa.int64(),
    }
)

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20


def write_archives(
    pages_df: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> None:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` to a new folder, one gzip stream per task.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest ID is written as a
    response, and the rest as revisit records that reference it and have no payload. Rows tied for that ID, including
    duplicate rows, are all responses. A row with a null ID is a revisit if any of its duplicates has an ID.

    Null HTML becomes an empty payload, and pages are never truncated. Null URLs are omitted, and line breaks in URLs
    are percent-encoded. Other columns are ignored. Empty input produces an archive with no records.
    """
    payload = coalesce(pages_df["html"].cast("binary"), lit(b""))
    url = replace(
        replace(pages_df["url"], lit("\r"), lit("%0D")), lit("\n"), lit("%0A")
    )
    payloads_df = pages_df.select(
        "page_id",
        url.alias("url"),
        payload.alias("payload"),
        sha1(payload).alias("digest"),
    )
    originals_df = materialize(
        payloads_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    records_df = sparse_lookup_join(payloads_df, originals_df, ["digest"]).select(
        _format_record(captured_at or datetime.now(UTC))
    )
    options = {
        "compression": "gzip",
        "zlib.compress.level": "BEST_SPEED",
        "lineSep": RECORD_END.decode(),
    }
    records_df.write.options(**options).text(path)


def _record_id(page_id_col: str, url_col: str) -> Column:
    """Build a deterministic, name-based UUID so that a retried task writes the same record."""
    digest = md5(to_json(array(col(page_id_col).cast("string"), url_col, "digest")))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_record(captured_at: datetime) -> Column:
    is_revisit = expr("original IS NOT NULL AND NOT page_id <=> original.page_id")
    captured_at_utc = captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at
    http_header = concat(
        lit(
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
        ),
        F.length("payload").cast("string"),
        lit("\r\n\r\n"),
    )
    body = when(is_revisit, lit("")).otherwise(col("payload").cast("string"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id", "url"),
        "WARC-Date": lit(f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": when(
            is_revisit, _record_id("original.page_id", "original.url")
        ),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.url")),
        "Page-ID": col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header) + octet_length(body),
    }
    header_lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat(
        concat_ws("\r\n", lit("WARC/1.1"), *header_lines),
        lit("\r\n\r\n"),
        http_header,
        body,
    )


def normalise_archives(
    spark: SparkSession, source: str, target: str, compression_level: int = 4
) -> DataFrame:
    """Rewrite each archive under ``source`` to a new folder, with one gzip member per record and a sidecar index.

    Returns a manifest with one row per file: ``source``, ``archive``, ``n_records`` and ``n_bytes``. Input files may
    be single-member gzip, multi-member gzip or uncompressed. Records are copied byte for byte, regardless of size.
    A truncated or non-WARC file fails the job with an error that includes its path. Output files are renamed to their
    final paths only once complete, the sidecar last, so failed tasks are safe to retry.
    """
    if Folder(spark, target).names():
        raise FileExistsError(f"{target} is not empty")
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(source)
    )
    output_dir = Folder(spark, target).create()

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            manifest_rows = [
                _normalise_file(path, output_dir, compression_level)
                for path in batch["path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(manifest_rows, _MANIFEST_SCHEMA)

    paths_df = files_df.select(col("_metadata.file_path").alias("path"))
    return materialize(
        paths_df.mapInArrow(normalise_partition, from_arrow_schema(_MANIFEST_SCHEMA))
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow filesystem and path.

    Hadoop uses the ``s3a`` scheme for S3 and leaves non-ASCII characters unescaped, so both need converting.
    """
    return FileSystem.from_uri(
        quote(
            f"s3{uri[3:]}" if uri.startswith("s3a:") else uri, safe=string.punctuation
        )
    )


def _open_decompressed(uri: str) -> BinaryIO:
    fs, path = _resolve_filesystem(uri)
    stream = fs.open_input_file(path)
    is_gzip = stream.read_at(2, 0) == b"\x1f\x8b"
    stream.seek(0)
    return io.BufferedReader(
        pa.CompressedInputStream(stream, "gzip") if is_gzip else stream, _BUFFER_BYTES
    )


def _normalise_file(source: str, output_dir: str, compression_level: int) -> dict:
    archive = f"{output_dir}/records-{hashlib.sha256(source.encode()).hexdigest()[:24]}.warc.gz"
    fs, path = _resolve_filesystem(archive)
    temp_path = f"{path.rpartition('/')[0]}/_draft-{unique_name()}"
    record_count = bytes_written = 0
    try:
        with (
            _open_decompressed(source) as input_stream,
            fs.open_output_stream(temp_path, None, _BUFFER_BYTES) as archive_stream,
            fs.open_output_stream(
                temp_path + INDEX_SUFFIX, None, _BUFFER_BYTES
            ) as index_stream,
        ):
            for header, offset, length in copy_as_gzip_members(
                input_stream, archive_stream, compression_level
            ):
                fields = {
                    column: header.fields.get(_HEADER_FIELDS[column].lower())
                    for column in _INDEXED_FIELDS
                }
                index_stream.write(
                    f"{json.dumps({'offset': offset, 'length': length} | fields)}\n".encode()
                )
                record_count, bytes_written = record_count + 1, offset + length
    except (MalformedArchiveError, OSError) as error:
        error.add_note(f"while normalising {source}")
        raise
    fs.move(temp_path, path)
    fs.move(temp_path + INDEX_SUFFIX, path + INDEX_SUFFIX)
    return {
        "source": source,
        "archive": archive,
        "n_records": record_count,
        "n_bytes": bytes_written,
    }


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the sidecar indexes in a folder.

    Returns the columns ``archive``, ``offset``, ``length``, ``record_type``, ``record_id`` and ``url``.
    """
    options = {"pathGlobFilter": f"*{INDEX_SUFFIX}", "mode": "FAILFAST"}
    index_df = (
        spark.read.schema(from_arrow_schema(_INDEX_SCHEMA))
        .options(**options)
        .json(path)
    )
    index_path = col("_metadata.file_path")
    return index_df.select(
        left(index_path, F.length(index_path) - len(INDEX_SUFFIX)).alias("archive"),
        *_INDEX_SCHEMA.names,
    )


def read_records(index_df: DataFrame, split_bytes: int = 4 << 20) -> DataFrame:
    """Read the ``payload`` and main header fields of the records referenced by the given ``read_index`` rows.

    Archives are distributed across tasks in splits of ``split_bytes``, regardless of individual file size.
    """
    split_id = floor(col("offset") / split_bytes)
    num_partitions = int(index_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Index rows are tiny compared with the reads they trigger, so AQE must not coalesce these partitions.
    locations_df = index_df.select("archive", "offset", "length").repartition(
        num_partitions, "archive", split_id
    )
    return locations_df.sortWithinPartitions("archive", "offset").mapInArrow(
        _fetch_records, from_arrow_schema(_RECORD_SCHEMA)
    )


def _fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entries = (entry for batch in batches for entry in zip(*batch.to_pydict().values()))
    for archive, archive_entries in itertools.groupby(
        entries, key=lambda entry: entry[0]
    ):
        fs, path = _resolve_filesystem(archive)
        records, buffered_bytes = [], 0
        with io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES) as stream:
            for _, offset, length in archive_entries:
                stream.seek(offset)
                record_stream = io.BytesIO(
                    zlib.decompress(stream.read(length), GZIP_FORMAT)
                )
                header = RecordHeader.read(record_stream)
                fields = {
                    column: header.fields.get(field.lower())
                    for column, field in _HEADER_FIELDS.items()
                }
                payload = extract_payload(header, b"".join(header.block(record_stream)))
                records.append(
                    {"archive": archive, "offset": offset, "payload": payload} | fields
                )
                buffered_bytes += record_stream.tell()
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Return responses and revisits with the payload replaced by ``payload_bytes`` and ``payload_digest`` (SHA-1).

    Both are computed from the bytes actually read. A revisit inherits them from the response it references, and gets
    that response's ``page_id`` as ``refers_to``. All three are null if the response is missing from the input.
    """
    metadata_df = materialize(
        records_df.where("record_type IN ('response', 'revisit')")
        .withColumns(
            {
                "payload_bytes": F.length("payload").cast("bigint"),
                "payload_digest": sha1("payload"),
            }
        )
        .drop("payload")
    )
    responses_df = metadata_df.where("record_type = 'response'")
    originals_df = responses_df.groupBy(col("record_id").alias("refers_to_record")).agg(
        F.max(
            struct("payload_bytes", "payload_digest", col("page_id").alias("refers_to"))
        ).alias("original")
    )
    revisits_df = metadata_df.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    resolved_df = lookup_join(
        revisits_df,
        originals_df.select("refers_to_record", "original.*"),
        ["refers_to_record"],
        "left",
    )
    return responses_df.unionByName(resolved_df, allowMissingColumns=True)
