"""Test lossless round trips through single-stream and normalised WARC archives."""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import zlib
from collections import Counter

import pytest

from fleetledger.llm import warc
from fleetledger.llm.queries import archived_pages
from fleetledger.llm.warc_records import (
    GZIP_FORMAT,
    MalformedArchiveError,
    copy_as_gzip_members,
)
from tests.comparison import assert_same_table
from tests.llm.corpus import (
    to_multiset,
    run_reference_sql,
    create_df,
    generate_text,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def make_warc_record(record_type: str, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nX-Folded: one\r\n two\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


RECORDS = [
    make_warc_record("warcinfo", b""),
    make_warc_record("resource", bytes(range(256)) * 9000),
    make_warc_record("metadata", make_warc_record("x", b"y")),
]


def split_gzip_members(data: bytes) -> list[bytes]:
    members = []
    while data:
        decompressor = zlib.decompressobj(GZIP_FORMAT)
        members.append(decompressor.decompress(data))
        data = decompressor.unused_data
    return members


def round_trip(pages, base_dir):
    warc.write_archives(pages, f"{base_dir}/streams")
    warc.normalise_archives(
        pages.sparkSession, f"{base_dir}/streams", f"{base_dir}/archives"
    )
    return warc.read_records(
        warc.read_index(pages.sparkSession, f"{base_dir}/archives"), split_bytes=500
    )


def test_normalises_any_layout_to_one_indexed_gzip_member_per_record(spark, tmp_path):
    content = b"".join(RECORDS)
    source = tmp_path / "in 100%"
    target = tmp_path / "out é"
    layouts = {
        "one stream.warc.gz": gzip.compress(content),
        "cut-anywhere.warc.gz": gzip.compress(content[:1000])
        + gzip.compress(content[1000:]),
        "plain.warc": content,
    }
    source.mkdir()
    for name, data in layouts.items():
        (source / name).write_bytes(data)
    assert to_multiset(
        warc.normalise_archives(spark, str(source), str(target)), "n_records"
    ) == {(3,): 3}
    with pytest.raises(FileExistsError):
        warc.normalise_archives(spark, str(source), str(target))
    assert len(list(target.iterdir())) == 2 * len(layouts)
    for archive in target.glob("*.warc.gz"):
        data = archive.read_bytes()
        index = map(
            json.loads,
            archive.with_name(archive.name + warc.INDEX_SUFFIX)
            .read_text()
            .splitlines(),
        )
        assert split_gzip_members(data) == RECORDS
        assert [
            gzip.decompress(data[entry["offset"] :][: entry["length"]])
            for entry in index
        ] == RECORDS
    metadata_records = warc.read_records(
        warc.read_index(spark, str(target)).filter("record_type = 'metadata'")
    )
    assert [bytes(row.payload) for row in metadata_records.collect()] == [
        make_warc_record("x", b"y")
    ] * 3


@pytest.mark.parametrize(
    "data", [b"<html>", RECORDS[1][:-10], RECORDS[0][:20], b"WARC/1.1\r\nA: b\r\n\r\n"]
)
def test_rejects_malformed_records(data):
    # The malformed inputs are synthetic.
    with pytest.raises(MalformedArchiveError):
        list(copy_as_gzip_members(io.BytesIO(data), io.BytesIO(), 1))


def test_truncated_file_fails_with_filename_and_publishes_nothing(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "cut.warc.gz").write_bytes(
        gzip.compress(b"".join(RECORDS))[:-30]
    )
    with pytest.raises(Exception, match="while normalising .*cut.warc.gz"):
        warc.normalise_archives(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert warc.read_index(spark, f"{tmp_path}/out").collect() == []


def test_round_trips_revisits_and_edge_case_pages(spark, tmp_path):
    large = "é" * 500
    small = "x" * 999
    warc_like = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0"
    expected_references = [
        *[
            ((1, "a", large), 7),
            ((None, "b", large), 7),
            ((7, "c", large), None),
            ((7, "c", large), None),
        ],
        *[
            ((2, None, small), None),
            ((3, "", small), None),
            ((4, "d\r\nWARC-Type: x", None), None),
        ],
        *[
            ((5, "e", ""), None),
            ((6, "f", warc_like), None),
            ((None, "g", generate_text(1, 500_000)), None),
        ],
    ]
    pages = create_df(
        spark, [page for page, _ in expected_references], PAGES_SCHEMA, partitions=2
    )
    records = round_trip(
        with_conflicting_columns(pages, "payload", "original"), tmp_path
    )
    assert {
        len(split_gzip_members(stream.read_bytes()))
        for stream in tmp_path.glob("streams/*.gz")
    } == {1}

    expected_payloads = Counter()
    expected_resolved = Counter()
    for (page_id, _, html), original_id in expected_references:
        page_id_str = page_id and str(page_id)
        payload = (html or "").encode()
        expected_payloads[page_id_str, b"" if original_id else payload] += 1
        record_type = "revisit" if original_id else "response"
        expected_resolved[
            page_id_str,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            record_type,
            original_id and str(original_id),
        ] += 1
    assert (
        Counter((row.page_id, bytes(row.payload)) for row in records.collect())
        == expected_payloads
    )
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert to_multiset(warc.resolve_revisits(records), *columns) == expected_resolved


def test_round_trips_empty_table(spark, tmp_path):
    assert (
        warc.resolve_revisits(
            round_trip(create_df(spark, [], PAGES_SCHEMA), tmp_path)
        ).collect()
        == []
    )


def test_archived_pages_matches_reference_sql(spark, sample_dir):
    assert_same_table(
        archived_pages(spark, sample_dir).toArrow(),
        run_reference_sql("archived_pages", sample_dir),
    )
