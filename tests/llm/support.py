"""Helpers that build small corpora for the text operator tests. All text is synthetic."""

import random

import pyarrow as pa

from tickwarden.llm.components import LINKS_PER_TASK
from tickwarden.llm.confirm import BLOCK_SHINGLES
from tickwarden.plans.joins import MAX_BROADCAST_KEYS
from tickwarden.plans.skew import MIN_CHUNK_ROWS

# Force small inputs through the code paths used for very large inputs.
AT_SCALE_CONF = {
    MIN_CHUNK_ROWS: "5",
    MAX_BROADCAST_KEYS: "8",
    LINKS_PER_TASK: "3",
    BLOCK_SHINGLES: "2000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "\t\r\n ",
    "a",
    "É",
    "é",
    "\x00",
    "🙂 𝒳",
    "a b",
    "x" * 5000,
]
# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = [
    "doc",
    "key",
    "hash",
    "number",
    "numbers",
    "lines",
    "bucket",
    "before",
    "seat",
    "a.b",
]


def make_docs_df(spark, records, **constants):
    """Build a ``(doc_id, text)`` DataFrame plus constant columns, coalesced to two partitions."""
    records = list(records)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in records], pa.int64()),
        "text": pa.array([text for _, text in records], pa.string()),
    }
    constant_columns = {
        name: pa.array([value] * len(records), pa.string())
        for name, value in constants.items()
    }
    return spark.createDataFrame(pa.table(columns | constant_columns)).coalesce(2)


def make_docs_with_conflicting_columns(spark, records, *extra_columns):
    return make_docs_df(
        spark, records, **dict.fromkeys([*CONFLICTING_COLUMNS, *extra_columns], "mine")
    )


def random_words(
    rng: random.Random, count: int, vocab_size: int = 100_000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]
