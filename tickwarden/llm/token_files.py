"""Read and write a corpus as compressed token ids, in ascending ``doc_id`` order.

A corpus directory contains ``.tok`` files and a Parquet manifest, ``index``. Only indexed files are
read, so orphan files from failed or retried tasks are harmless. Each file stores whole documents:

- the magic bytes, document count and block count;
- each document's id, null-id flag and token count;
- each block's size in bytes, then a CRC-32 of all preceding bytes;
- the blocks, encoded by :mod:`tickwarden.llm.range_coder`. All integers are little-endian.
"""

import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickwarden.llm.ragged import RaggedArray
from tickwarden.llm.range_coder import CorruptBlockError, decode_blocks, encode_blocks
from tickwarden.llm.rows import coalesce_text
from tickwarden.llm.storage import resolve_filesystem
from tickwarden.llm.tasks import Batches, map_batches, rechunk_batches
from tickwarden.llm.tokenizing import ENCODE_BYTES, SharedTokenizer
from tickwarden.plans.skew import get_shuffle_partitions
from tickwarden.sources.files import HadoopDirectory

BLOCK_IDS = 2048
FILE_IDS = 2**23
_MAGIC = b"TWTOK\x00\x00\x01"
_HEADER = struct.Struct("<8sII")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_ids", "<i8")])
# "first" is the file's token offset within the partition that wrote it.
_INDEX_SCHEMA = pa.schema(
    {"partition": pa.int32(), "name": pa.string()}
    | dict.fromkeys(["first", "n_ids", "n_docs", "n_bytes"], pa.int64())
)


def write_token_files(
    docs_df: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_ids: int = BLOCK_IDS,
    file_ids: int = FILE_IDS,
) -> None:
    """Tokenize each full text, append ``end_id``, and write the token files under ``path``.

    Files roll over once they reach ``file_ids`` tokens, which bounds task memory. Null texts are
    treated as empty, null ids sort first, ties on id are ordered by text hash, and duplicate rows
    are kept. Other columns are ignored. Empty input produces an empty index. The write fails if
    the directory already has an index.
    """
    spark = docs_df.sparkSession
    corpus_dir = HadoopDirectory(spark, path).qualified_path
    tokenizer = SharedTokenizer.from_file(spark, tokenizer_path)

    def iter_file_contents(batches: Batches) -> Iterator[tuple[pa.Array, RaggedArray]]:
        doc_ids, token_ids = [], []
        for batch in rechunk_batches(batches, size=min(ENCODE_BYTES, file_ids)):
            if sum(len(chunk.values) for chunk in token_ids) >= file_ids:
                yield _concat_and_clear(doc_ids, pa.concat_arrays), _concat_and_clear(
                    token_ids, RaggedArray.concat
                )
            doc_ids.append(pa.concat_arrays([batch["doc_id"]]))
            token_ids.append(tokenizer.encoder().encode(batch["text"], end_id))
        if token_ids:
            yield _concat_and_clear(doc_ids, pa.concat_arrays), _concat_and_clear(
                token_ids, RaggedArray.concat
            )

    def write_partition(batches: Batches) -> Batches:
        filesystem, root = resolve_filesystem(corpus_dir)
        filesystem.create_dir(root)
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for file_number, (doc_ids, token_ids) in enumerate(iter_file_contents(batches)):
            file_name = (
                f"part-{partition_id:06d}-{file_number:04d}-{uuid.uuid4().hex[:12]}.tok"
            )
            content = encode_file(doc_ids, token_ids, block_ids)
            with filesystem.open_output_stream(f"{root}/{file_name}") as file:
                file.write(content)
            index_entry = (
                partition_id,
                file_name,
                token_offset,
                len(token_ids.values),
                len(doc_ids),
                len(content),
            )
            yield pa.record_batch([[value] for value in index_entry], _INDEX_SCHEMA)
            token_offset += len(token_ids.values)

    texts_df = docs_df.select(F.col("doc_id").cast("long"), coalesce_text())
    sorted_df = texts_df.orderBy("doc_id", F.xxhash64("text"))
    map_batches(
        sorted_df, write_partition, from_arrow_schema(_INDEX_SCHEMA)
    ).write.parquet(f"{corpus_dir}/index")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian 32-bit integers. A corrupt file fails the read.
    """
    corpus_dir = HadoopDirectory(spark, path).qualified_path

    def read_partition(batches: Batches) -> Batches:
        filesystem, root = resolve_filesystem(corpus_dir)
        for index_entry in (row for batch in batches for row in batch.to_pylist()):
            with filesystem.open_input_stream(f"{root}/{index_entry['name']}") as file:
                doc_ids, token_ids = decode_file(file.readall())
            columns = [
                doc_ids,
                index_entry["start"] + token_ids.offsets[:-1],
                token_ids.lengths,
                token_ids.to_binary(),
            ]
            doc_batch = pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
            yield from rechunk_batches([doc_batch], "ids")

    index_df = spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{corpus_dir}/index"
    )
    token_count = F.sum("n_ids")
    partition_offset = (
        F.sum(token_count).over(Window.orderBy("partition")) - token_count
    )
    # Safe to broadcast: one row per partition that wrote files.
    offsets_df = F.broadcast(
        index_df.groupBy("partition").agg(partition_offset.alias("earlier"))
    )
    file_start = (F.col("earlier") + F.col("first")).alias("start")
    files_df = index_df.join(offsets_df, "partition").select("name", file_start)
    repartitioned_df = files_df.repartitionByRange(
        get_shuffle_partitions(spark), "start"
    )
    return map_batches(
        repartitioned_df,
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def encode_file(
    doc_ids: pa.Array, token_ids: RaggedArray, block_ids: int = BLOCK_IDS
) -> bytes:
    """Serialize document ids and token ids to the ``.tok`` file format."""
    blocks = encode_blocks(token_ids.values, block_ids)
    doc_metadata = np.zeros(len(doc_ids), _DOCUMENT_DTYPE)
    doc_metadata["doc_id"], doc_metadata["is_null"] = (
        doc_ids.fill_null(0),
        doc_ids.is_null(),
    )
    doc_metadata["n_ids"] = token_ids.lengths
    block_sizes = np.array([len(block) for block in blocks], "<u4")
    header = (
        _HEADER.pack(_MAGIC, len(doc_metadata), len(blocks))
        + doc_metadata.tobytes()
        + block_sizes.tobytes()
    )
    return b"".join([header, zlib.crc32(header).to_bytes(4, "little"), *blocks])


def decode_file(content: bytes) -> tuple[pa.Array, RaggedArray]:
    """Deserialize a ``.tok`` file into document ids and token ids."""
    if len(content) < _HEADER.size or not content.startswith(_MAGIC):
        raise CorruptBlockError("not a token file")
    _, num_docs, num_blocks = _HEADER.unpack_from(content)
    sizes_offset = _HEADER.size + num_docs * _DOCUMENT_DTYPE.itemsize
    header_end = sizes_offset + 4 * num_blocks
    if (
        zlib.crc32(content[:header_end]).to_bytes(4, "little")
        != content[header_end : header_end + 4]
    ):
        raise CorruptBlockError("the file's directory does not match its checksum")
    doc_metadata = np.frombuffer(content, _DOCUMENT_DTYPE, num_docs, _HEADER.size)
    block_offsets = np.cumsum(
        [
            header_end + 4,
            *np.frombuffer(content, "<u4", num_blocks, sizes_offset).tolist(),
        ]
    )
    token_ids = decode_blocks(
        [content[start:stop] for start, stop in pairwise(block_offsets.tolist())]
    )
    doc_ids = pa.array(
        doc_metadata["doc_id"].copy(), mask=doc_metadata["is_null"].copy()
    )
    return doc_ids, RaggedArray.of_lengths(token_ids, doc_metadata["n_ids"])


def _concat_and_clear(chunks: list, concat_fn):
    """Concatenate the chunks and clear the list to avoid keeping two copies in memory."""
    combined = concat_fn(chunks)
    chunks.clear()
    return combined
