"""Predefined queries that take ``(spark, data_dir)`` and apply each operator to a full table.

``data_dir`` contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``conversations`` as
``<name>.parquet``. Texts and token ids are reported as digests so that runs are cheap to compare.
The ``*_SQL`` constants are equivalent DuckDB queries that the tests use as a reference.
"""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.llm import (
    chat,
    decontamination,
    exact_dedup,
    line_dedup,
    near_dedup,
    packing,
    sharding,
    token_files,
    toxicity,
    warc,
)
from tickwarden.llm.minhash import Similarity
from tickwarden.llm.rows import coalesce_text
from tickwarden.plans.scratch import new_scratch_path

NUM_SHARDS = 24
TOKENIZER_FILE = "word_bpe_49k.json"
PACKING_END_ID = 1
TOKEN_FILE_END_ID = 2


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(folder: str | None = None) -> str:
    """Return the tokenizer path under ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag and the tiles of its worst leak."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return decontamination.mark_contaminated(
        docs, table(spark, data_dir, "benchmark")
    ).drop("text")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss text extracted from the output."""
    examples = chat.render(chat.format_turns(turns)).withColumns(
        {
            "turns": chat.parse(F.col("text")),
            "trained": chat.loss_text(F.col("segments")),
        }
    )
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    return examples.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
        "in_order",
        "accepting",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the id retained from its group of exact duplicates."""
    return exact_dedup.mark_exact_duplicates(
        table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.sha2(coalesce_text(), 256).alias("text_sha256"),
    )


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def is_held_out() -> Column:
    """Return whether a document's label is held out from training for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with a third of the labels held out, then score every document."""
    docs = table(spark, data_dir, "documents")
    model = toxicity.train(docs, table(spark, data_dir, "labels").where(~is_held_out()))
    predicted = (F.col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int")
    return toxicity.with_toxicity_score(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents, and hash each document's remaining text."""
    cleaned = line_dedup.remove_repeated_lines(table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


REPEATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(split) AS line, generate_subscripts(split, 1) AS number
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS split FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, key != '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged
GROUP BY doc_id
"""


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return each chunk's sequence assignment, with a checksum in place of its token ids."""
    chunks = packing.tokenize_and_chunk(docs, resolve_tokenizer_path(), PACKING_END_ID)
    return packing.pack(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return one row per chunk."""
    return packing_plan(table(spark, data_dir, "documents"))


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files to shared scratch storage, then read and summarize them."""
    output_dir = new_scratch_path(spark, "tokens")
    docs = table(spark, data_dir, "documents")
    token_files.write_token_files(
        docs, output_dir, resolve_tokenizer_path(), TOKEN_FILE_END_ID
    )
    stored = token_files.read_token_files(spark, output_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC files to shared scratch storage, then read back each capture."""
    output_dir = new_scratch_path(spark, "archives")
    warc.write_archives(table(spark, data_dir, "pages"), output_dir, datetime.now(UTC))
    records = warc.read_archives(spark, output_dir).select(
        "record_id",
        "type",
        "concurrent_to",
        "refers_to",
        "fields",
        "payload_bytes",
        "payload_sha1",
    )
    captures = warc.assemble_captures(records).select(
        "capture_id",
        "part",
        F.get("metadata", 0)["fields"]["page-id"].cast("long").alias("page_id"),
        F.size("requests").alias("n_requests"),
        *(
            f"response.{name}"
            for name in ("type", "refers_to", "payload_bytes", "payload_sha1")
        ),
    )
    lookup_cols = ("page_id", "payload_bytes", "payload_sha1")
    return warc.resolve_revisits(captures, F.col("refers_to"), *lookup_cols).select(
        "page_id",
        F.coalesce("original.payload_bytes", "payload_bytes").alias("payload_bytes"),
        F.coalesce("original.payload_sha1", "payload_sha1").alias("payload_digest"),
        F.col("type").alias("record_type"),
        F.col("original.page_id").alias("refers_to"),
        "n_requests",
    )


WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, 5 * i + 1, 5))::INT + 1]
           FOR i IN range(32)], '') AS payload_digest,
       CASE WHEN page_id = original THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(original, page_id) AS refers_to, 1 AS n_requests
FROM payloads
"""


def rendezvous_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard if one more shard were added."""
    content = coalesce_text().cast("binary")
    records = table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(content).cast("long") + 8).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    shard_after_resize = sharding.rendezvous_shard(
        F.col("doc_id"), [1] * (NUM_SHARDS + 1)
    )
    return sharding.assign_shards(records, [1] * NUM_SHARDS).withColumn(
        "grown_shard", shard_after_resize
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and an 80% Jaccard threshold."""
    docs = table(spark, data_dir, "documents")
    return near_dedup.find_near_duplicates(
        docs, Similarity(shingle_words=4, percent=80)
    )
