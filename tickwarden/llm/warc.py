"""Write pages to WARC archives, read archives, and group their records into captures.

A capture is a main record (response, revisit or resource) plus the request and metadata records
linked to it by ``WARC-Concurrent-To``. These may appear in any order and in different files.
"""

import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial, reduce
from itertools import chain, count
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickwarden.llm import warc_format
from tickwarden.llm.rows import quoted_columns, coalesce_text
from tickwarden.llm.storage import resolve_filesystem
from tickwarden.llm.tasks import Batches, map_batches, rechunk_batches
from tickwarden.plans.joins import size_aware_join
from tickwarden.plans.scratch import checkpoint
from tickwarden.plans.skew import get_shuffle_partitions
from tickwarden.sources.files import HadoopDirectory

FILE_BYTES = 2**30
RECORDS_PER_ROW = 1000
_MAIN_TYPES = ("response", "revisit", "resource")
# WARC 1.1 profile for a revisit whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BATCH_BYTES = 2**22
_RECORD_BYTES = 512
_INDEX_SCHEMA = "name string, n_captures long"
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "type": pa.string(),
        "date": pa.string(),
        "target_uri": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "declared_digest": pa.string(),
        "head": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_sha1": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write request, response and metadata records for each (``page_id``, ``url``, ``html``) row.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the largest ``page_id`` is written
    as the response and the others as revisits of it. The Parquet table ``_index`` is the manifest
    of committed files, so task retries add no records. The write fails if it already exists.

    Null HTML is treated as empty, a null or empty URL becomes ``about:blank``, and null ids sort
    first. Duplicate rows produce records with the same ids, which assemble into one capture. Other
    columns are ignored, and empty input writes no archive.
    """
    folder = HadoopDirectory(pages.sparkSession, path).qualified_path
    payload = coalesce_text("html").cast("binary")
    df = pages.select("page_id", coalesce_text("url"), payload.alias("payload"))
    df = df.withColumn("content", F.sha2("payload", 256))
    df = df.withColumn(
        "capture", F.md5(F.to_json(F.struct("page_id", "url", "content")))
    )
    originals = (
        df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "capture", "url")).alias("original"),
            F.count("*").alias("n"),
        )
        .where("n > 1")
        .drop("n")
    )
    row_bytes = (
        F.length("content")
        + F.length("original.capture")
        + F.octet_length("original.url")
    )
    joined = size_aware_join(df, checkpoint(originals), "content", "left", row_bytes)
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_fn = partial(_write_files, folder=folder, date=date, file_bytes=file_bytes)
    map_batches(joined.drop("content"), write_fn, _INDEX_SCHEMA).write.parquet(
        f"{folder}/_index/files"
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of archives into one row per record. Files are streamed, so any size works.

    Without an ``_index``, all ``.warc`` and ``.warc.gz`` files under ``path`` are read recursively.
    HTTP messages are split into ``head`` and ``payload``, and metadata is parsed into ``fields``.
    For main records, ``payload_sha1`` is computed from the bytes read. A corrupt archive raises an
    error that includes its path.
    """
    directory = HadoopDirectory(spark, path)
    if directory.exists("_index"):
        manifest = spark.read.schema(_INDEX_SCHEMA).parquet(
            f"{directory.qualified_path}/_index/files"
        )
        files = manifest.select(
            F.concat(F.lit(f"{directory.qualified_path}/"), "name").alias("path")
        )
    else:
        options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": "true"}
        files = spark.read.load(directory.path, "binaryFile", **options).select("path")
    repartitioned = files.repartitionByRange(get_shuffle_partitions(spark), "path")
    return map_batches(repartitioned, _read_files, from_arrow_schema(_RECORD_SCHEMA))


def assemble_captures(
    records: DataFrame, records_per_row: int = RECORDS_PER_ROW
) -> DataFrame:
    """Group records into one row per capture.

    The output columns are ``capture_id``, ``part``, ``response``, ``requests`` and ``metadata``.
    Records are nested with all their columns, so drop unneeded ones first. Links are undirected and
    are followed transitively through non-main records, even missing ones. A record equidistant from
    two captures is assigned to the smaller id, and an orphan gets a row with a null response.

    Records are deduplicated by id, ``warcinfo`` is dropped, and other or null types go under
    ``metadata``. A record with a null id is keyed by a hash of its columns, and null links are
    ignored. A capture with more than ``records_per_row`` records is split into multiple parts.
    """
    record = F.struct(*quoted_columns(records))
    record_id = F.coalesce("record_id", F.sha2(F.to_json(record), 256)).alias(
        "record_id"
    )
    records = records.select(
        record_id, coalesce_text("type"), "concurrent_to", record.alias("record")
    )
    records = checkpoint(records.where("type != 'warcinfo'"))
    assigned = size_aware_join(
        records, _owners(records), "record_id", "left", _id_bytes()
    )
    assigned = assigned.withColumn("capture_id", F.coalesce("capture_id", "record_id"))
    part_counts = assigned.groupBy("capture_id").agg(
        F.ceil(F.count("*") / records_per_row).alias("parts")
    )
    is_main = F.col("type").isin(*_MAIN_TYPES)
    is_request = F.col("type") == "request"
    part = F.zeroifnull(F.when(~is_main, F.pmod(F.xxhash64("record_id"), "parts")))

    def collect_sorted(condition: Column) -> Column:
        matches = F.collect_list(F.when(condition, F.col("record")))
        return F.array_sort(
            matches, lambda a, b: F.when(a.record_id < b.record_id, -1).otherwise(1)
        )

    return (
        size_aware_join(
            assigned, checkpoint(part_counts.where("parts > 1")), "capture_id"
        )
        .withColumn("part", part)
        .repartition("capture_id", "part")
        .dropDuplicates(["capture_id", "part", "record_id"])
        .groupBy("capture_id", "part")
        .agg(
            F.first(F.when(is_main, F.col("record")), ignorenulls=True).alias(
                "response"
            ),
            collect_sorted(is_request).alias("requests"),
            collect_sorted(~is_main & ~is_request).alias("metadata"),
        )
    )


def resolve_revisits(
    captures: DataFrame, refers_to: Column, *wanted: Column | str
) -> DataFrame:
    """Add an ``original`` struct with the ``wanted`` columns of the referenced capture.

    The struct is null if there is no match. The ``wanted`` columns should hold small values.
    """
    captures = checkpoint(
        captures.drop("original").withColumn("original_id", refers_to)
    )
    revisits = captures.where(F.col("original_id").isNotNull())
    original_ids = checkpoint(
        revisits.select(F.col("original_id").alias("capture_id")).distinct()
    )
    originals = (
        size_aware_join(
            captures, original_ids, "capture_id", "left_semi", F.length("capture_id")
        )
        .where("part = 0")
        .select(
            F.col("capture_id").alias("original_id"),
            F.struct(*wanted).alias("original"),
        )
    )
    row_bytes = F.length("original_id") + F.length(F.to_json("original"))
    resolved = size_aware_join(
        revisits, checkpoint(originals), "original_id", "left", row_bytes
    )
    non_revisits = captures.where(F.col("original_id").isNull())
    return non_revisits.unionByName(resolved, allowMissingColumns=True).drop(
        "original_id"
    )


def _owners(records: DataFrame) -> DataFrame:
    """Map linked records to a ``capture_id`` by breadth-first search from the main records."""
    directed_edges = records.select(
        "record_id", F.explode("concurrent_to").alias("neighbour")
    )
    edges = directed_edges.union(directed_edges.select("neighbour", "record_id"))
    main_ids = (
        records.where(F.col("type").isin(*_MAIN_TYPES)).select("record_id").distinct()
    )
    frontier = checkpoint(main_ids.withColumn("capture_id", F.col("record_id")))
    assignments = [frontier.limit(0)]
    while not frontier.isEmpty():
        edges = checkpoint(
            size_aware_join(edges, frontier, "record_id", "left_anti", _id_bytes())
        )
        if edges.isEmpty():
            break
        neighbours = frontier.withColumn("neighbour", F.col("record_id")).drop(
            "record_id"
        )
        candidates = size_aware_join(
            edges, neighbours, "neighbour", "inner", _id_bytes()
        )
        frontier = checkpoint(
            candidates.groupBy("record_id").agg(F.min("capture_id").alias("capture_id"))
        )
        assignments.append(frontier)
    return reduce(DataFrame.unionByName, assignments)


def _id_bytes() -> Column:
    return 2 * F.length("capture_id")


def _write_files(batches: Batches, folder: str, date: str, file_bytes: int) -> Batches:
    fs, root = resolve_filesystem(folder)
    fs.create_dir(root)
    pages = (
        page
        for batch in rechunk_batches(batches, "payload")
        for page in batch.to_pylist()
    )
    for file_index, first_page in zip(count(), pages):
        file_id = uuid.uuid4()
        filename = f"part-{TaskContext.get().partitionId():06d}-{file_index:04d}-{file_id.hex[:12]}.warc.gz"
        warcinfo = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": f"<{file_id.urn}>",
            "WARC-Date": date,
        }
        warcinfo |= {
            "WARC-Filename": filename,
            "Content-Type": "application/warc-fields",
        }
        n_captures = 0
        with fs.open_output_stream(f"{root}/{filename}", None, _BATCH_BYTES) as file:
            bytes_written = file.write(
                warc_format.compress_record(warcinfo, b"software: tickwarden\r\n")
            )
            for page in chain([first_page], pages):
                bytes_written += file.write(
                    b"".join(_build_capture_records(page, date))
                )
                n_captures += 1
                if bytes_written >= file_bytes:
                    break
        yield pa.record_batch({"name": [filename], "n_captures": [n_captures]})


def _build_capture_records(page: dict, date: str) -> Iterator[bytes]:
    uri = _target_uri(page["url"])
    payload = page["payload"]
    original = page["original"]
    main_id = _record_id(page["capture"], "response")

    def build_record(
        warc_type: str,
        record_id: str,
        content_type: str,
        block: bytes,
        extra_fields: dict,
    ) -> bytes:
        fields = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
        }
        fields |= {"WARC-Target-URI": uri, "Content-Type": content_type}
        return warc_format.compress_record(fields | extra_fields, block)

    def build_concurrent_record(warc_type: str, content_type: str, text: str) -> bytes:
        record_id = _record_id(page["capture"], warc_type)
        return build_record(
            warc_type,
            record_id,
            content_type,
            text.encode(),
            {"WARC-Concurrent-To": main_id},
        )

    host, _, resource = uri.partition("#")[0].partition("://")[2].partition("/")
    request = f"GET /{resource} HTTP/1.1\r\nHost: {host}\r\n\r\n"
    yield build_concurrent_record(
        "request", "application/http; msgtype=request", request
    )

    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    head += b"Content-Length: %d\r\n\r\n" % len(payload)
    extra_fields = {"WARC-Payload-Digest": f"sha1:{warc_format.sha1_base32(payload)}"}
    warc_type, block = "response", head + payload
    if original and original["capture"] != page["capture"]:
        warc_type, block = "revisit", head
        extra_fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        extra_fields["WARC-Refers-To"] = _record_id(original["capture"], "response")
        extra_fields["WARC-Refers-To-Target-URI"] = _target_uri(original["url"])
        extra_fields["WARC-Refers-To-Date"] = date
    yield build_record(
        warc_type, main_id, "application/http; msgtype=response", block, extra_fields
    )

    metadata = "" if page["page_id"] is None else f"page-id: {page['page_id']}\r\n"
    yield build_concurrent_record("metadata", "application/warc-fields", metadata)


def _record_id(capture_hash: str, warc_type: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, capture_hash + warc_type).urn}>"


def _target_uri(url: str) -> str:
    return quote(url, safe=punctuation) or "about:blank"


def _read_files(batches: Batches) -> Batches:
    rows, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        for row in _read_file(path):
            rows.append(row)
            buffered_bytes += row["payload_bytes"] + _RECORD_BYTES
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _read_file(path: str) -> Iterator[dict]:
    fs, fs_path = resolve_filesystem(path)
    with fs.open_input_stream(fs_path) as stream:
        try:
            records = warc_format.read_records(io.BufferedReader(stream, 2**16))
            for index, (fields, block) in enumerate(records):
                yield _record_to_row(fields, block, f"{path}#{index}")
        except (OSError, warc_format.CorruptArchiveError) as error:
            error.add_note(f"while reading {path}")
            raise


def _record_to_row(fields: dict[str, str], block: bytes, fallback_id: str) -> dict:
    warc_type = fields.get("warc-type")
    content_type = fields.get("content-type", "").lower()
    is_http = content_type.startswith("application/http")
    has_fields = content_type.startswith("application/warc-fields")
    head, payload = warc_format.split_http(block) if is_http else (None, block)
    return {
        "record_id": fields.get("warc-record-id", fallback_id),
        "type": warc_type,
        "date": fields.get("warc-date"),
        "target_uri": fields.get("warc-target-uri"),
        "concurrent_to": fields.get("warc-concurrent-to", "").split(),
        "refers_to": fields.get("warc-refers-to"),
        "declared_digest": fields.get("warc-payload-digest"),
        "head": head.decode("latin-1") if is_http else None,
        "fields": warc_format.parse_fields(block) if has_fields else None,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_sha1": (
            warc_format.sha1_base32(payload) if warc_type in _MAIN_TYPES else None
        ),
    }
