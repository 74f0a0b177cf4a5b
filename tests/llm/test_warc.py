"""Tests for WARC format compliance and capture assembly from synthetic third-party records."""

import gzip
import zlib
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import assert_same_rows, rows
from tickwarden.llm import warc

NOON = datetime(2025, 1, 2, 12, tzinfo=UTC)
SCHEMA = pa.schema({"page_id": "int64", "url": "string", "html": "string"})


def make_pages_df(spark, records):
    table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in records], SCHEMA
    )
    return spark.createDataFrame(table).withColumn("payload", F.lit("mine")).coalesce(2)


def record(warc_type, record_id, *concurrent_ids, block=b""):
    fields = [
        f"warc-type:{warc_type}",
        f"WARC-Record-ID:\r\n <{record_id}>",
        f"Content-Length: {len(block)}",
    ]
    fields += [
        f"WARC-Concurrent-To: <{concurrent_id}>" for concurrent_id in concurrent_ids
    ]
    return "\r\n".join(["WARC/1.0", *fields, "", ""]).encode() + block + b"\r\n\r\n"


def summarize_captures(captures_df):
    def format_ids(records):
        return "".join(
            rec["record_id"].strip("<>") + " " for rec in records if rec
        ).strip()

    captures = rows(captures_df, "response", "requests", "metadata")
    return [
        (format_ids([response]), format_ids(requests), format_ids(metadata))
        for response, requests, metadata in captures
    ]


def test_pages_round_trip_with_revisits_resolved(any_scale, tmp_path):
    edge_case_html = "a\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\n\n\x00é🙂"
    html_bodies = [edge_case_html, None, "", "x" * 3_000_000, edge_case_html] + [
        "<p>hot</p>"
    ] * 20
    records = [
        (page_id, f"http://example.com/{page_id}", html)
        for page_id, html in enumerate(html_bodies)
    ]
    records += [
        (None, None, "<p>hot</p>"),
        (30, "http://example.com/a b\r\nWARC-Type: é", "own"),
    ]
    archive_dir = str(tmp_path / "an archive")
    warc.write_archives(
        make_pages_df(any_scale, records + records[3:6]),
        archive_dir,
        NOON,
        file_bytes=3000,
    )

    captures_df = warc.assemble_captures(
        warc.read_archives(any_scale, archive_dir)
    ).withColumn("page_id", F.col("metadata")[0]["fields"]["page-id"].cast("long"))
    actual = warc.resolve_revisits(captures_df, F.col("response.refers_to"), "page_id")
    actual = rows(
        actual, "page_id", "response.type", "original.page_id", "response.payload"
    )
    last_id_by_html = {
        html or "": page_id for page_id, _, html in records if page_id is not None
    }
    expected = [
        (
            (page_id, "response", None, (html or "").encode())
            if last_id_by_html[html or ""] == page_id
            else (page_id, "revisit", last_id_by_html[html or ""], b"")
        )
        for page_id, _, html in records
    ]
    assert_same_rows(actual, expected)
    ((request,),) = rows(
        captures_df.where("page_id = 30").select(F.explode("requests.head"))
    )
    assert (
        request == "GET /a%20b%0D%0AWARC-Type:%20%C3%A9 HTTP/1.1\r\nHost: example.com"
    )


def test_each_record_is_a_gzip_member_and_small_payloads_are_never_revisits(
    spark, tmp_path
):
    records = [(page_id, "http://example.com/", "abc") for page_id in range(2)]
    warc.write_archives(
        make_pages_df(spark, records).coalesce(1),
        str(tmp_path),
        NOON,
        min_revisit_bytes=4,
    )
    (archive_path,) = tmp_path.glob("*.warc.gz")
    remaining, members = archive_path.read_bytes(), []
    while remaining:
        members.append((decompressor := zlib.decompressobj(31)).decompress(remaining))
        remaining = decompressor.unused_data
    warc_types = [
        member.split(b"\r\n")[1].removeprefix(b"WARC-Type: ") for member in members
    ]
    assert warc_types == [b"warcinfo", *[b"request", b"response", b"metadata"] * 2]
    assert (
        b"\r\nWARC-Payload-Digest: sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5\r\n"
        in members[2]
    )
    assert b"\r\nWARC-Date: 2025-01-02T12:00:00Z\r\n" in members[2]
    assert members[2].endswith(b"\r\n\r\nabc\r\n\r\n")

    (tmp_path / "of-a-lost-task.warc.gz").write_bytes(archive_path.read_bytes()[:50])
    assert warc.read_archives(spark, str(tmp_path)).count() == len(members)


def test_links_are_followed_in_both_directions_across_files(spark, tmp_path):
    first_records = [
        record("warcinfo", "info"),
        record("request", "q1", "r1"),
        record("response", "r2", "q2", "absent"),
        record("metadata", "m2", "q2"),
        record("request", "orphan", "also-absent"),
        record("metadata", "m3", "absent"),
        record("metadata", "shared", "r2", "r1"),
    ]
    second_records = [
        record("response", "r1"),
        record("request", "q2"),
        record("resource", "r3", "r1"),
    ]
    (tmp_path / "first.warc").write_bytes(b"".join(first_records))
    (tmp_path / "second.warc.gz").write_bytes(
        gzip.compress(b"".join(second_records + first_records[1:3]))
    )
    assert_same_rows(
        summarize_captures(
            warc.assemble_captures(warc.read_archives(spark, str(tmp_path)))
        ),
        [
            ("r1", "q1", "shared"),
            ("r2", "q2", "m2 m3"),
            ("r3", "", ""),
            ("", "orphan", ""),
        ],
    )


def test_oversized_capture_is_split_across_rows(spark, tmp_path):
    metadata_records = [record("metadata", f"m{i}", "r") for i in range(300)]
    (tmp_path / "hot.warc").write_bytes(
        b"".join([record("response", "r"), *metadata_records])
    )
    actual = summarize_captures(
        warc.assemble_captures(warc.read_archives(spark, str(tmp_path)), 50)
    )
    sizes = [len(metadata_ids.split()) for *_, metadata_ids in actual]
    assert (
        sum(sizes) == 300
        and max(sizes) < 75
        and [row[0] for row in actual].count("r") == 1
    )


def test_truncated_archive_raises_and_empty_input_yields_no_captures(spark, tmp_path):
    warc.write_archives(make_pages_df(spark, []), str(tmp_path / "empty"), NOON)
    assert (
        rows(warc.assemble_captures(warc.read_archives(spark, str(tmp_path / "empty"))))
        == []
    )
    (tmp_path / "cut.warc").write_bytes(
        record("response", "r", block=b"cut on purpose")[:-9]
    )
    with pytest.raises(PySparkException, match="cut.warc"):
        warc.read_archives(spark, str(tmp_path)).count()


def test_distinct_records_with_null_ids_are_not_merged(any_scale):
    # Build the records directly because the reader always assigns an ID.
    records = [
        ("main", "response", None, "named"),
        (None, "request", ["main", None], "first"),
        (None, "request", ["main"], "second"),
        (None, "request", ["main"], "second"),
        (None, None, ["main"], "untyped"),
        (None, "response", [None], "one"),
        (None, "response", [None], "other"),
    ]
    column_names = ["record_id", "type", "concurrent_to", "record"]
    records_df = any_scale.createDataFrame(
        pa.table(list(map(list, zip(*records))), column_names)
    )
    captures = warc.assemble_captures(records_df).collect()
    assert sorted(
        (
            capture.response.record,
            sorted(rec.record for rec in capture.requests + capture.metadata),
        )
        for capture in captures
    ) == [("named", ["first", "second", "untyped"]), ("one", []), ("other", [])]
