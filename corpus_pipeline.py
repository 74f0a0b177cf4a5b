"""Clean raw documents and pack them into training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the ``labels`` and
``benchmark`` tables. Every stage except the last preserves its input columns. Null texts are treated
as empty, duplicate rows are kept or dropped together, and every stage accepts an empty table.

Usage: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden import build_session
from tickwarden.llm import decontamination, line_dedup, near_dedup, packing, toxicity
from tickwarden.llm.queries import (
    PACKING_END_ID,
    packing_plan,
    table,
    resolve_tokenizer_path,
)
from tickwarden.plans.scratch import new_scratch_path

type Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents, then drop all documents scored as toxic."""
    return toxicity.drop_toxic(
        docs, toxicity.train(docs, table(spark, sf_dir, "labels"))
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines that appear in ten or more documents, keeping the first occurrence.

    Documents left blank are dropped. ``n_chars``, if present, is recomputed when the text changes.
    """
    nested_df = docs.select("doc_id", "text", F.struct("*").alias("row"))
    deduped_df = line_dedup.remove_repeated_lines(nested_df, keep_first=True)
    is_unchanged = F.col("n_dropped") == 0
    is_blank = F.btrim("text", F.lit(line_dedup.WHITE_SPACE)) == ""
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    row = F.when(is_unchanged, F.col("row")).otherwise(updated_row)
    return (
        deduped_df.where(is_unchanged | ~is_blank)
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each cluster with 80% five-word shingle similarity."""
    return near_dedup.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item, in any order."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the remaining documents and assign each chunk a sequence and an offset within it."""
    return packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared scratch folder."""
    return _apply_stages(spark, STAGES, sf_dir, new_scratch_path(spark, "corpus"))


def write_corpus(
    spark: SparkSession,
    data_dir: str,
    path: str,
    tokenizer: str,
    end_id: int = PACKING_END_ID,
    capacity: int = packing.CAPACITY,
) -> dict[str, int]:
    """Clean ``documents`` as :func:`run` does, then write the packed token ids for training.

    Each cleaning stage writes to a folder named after it under ``path``, and ``sequences`` holds
    one row per packed sequence. Returns the row count at each step. Existing output is never
    overwritten: the write fails if the path holds an earlier result.
    """
    cleaning_stages = STAGES[:-1]
    docs = _apply_stages(spark, cleaning_stages, data_dir, path)
    chunks_df = packing.tokenize_and_chunk(docs, tokenizer, end_id, capacity)
    packing.assemble_sequences(packing.pack(chunks_df, capacity)).write.parquet(
        f"{path}/sequences"
    )
    output_names = [*(name for name, _ in cleaning_stages), "sequences"]
    counts = {
        name: spark.read.parquet(f"{path}/{name}").count() for name in output_names
    }
    return {"documents": table(spark, data_dir, "documents").count()} | counts


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="holds documents, labels and benchmark as NAME.parquet"
    )
    parser.add_argument(
        "path", help="a new folder for each stage's documents and the sequences"
    )
    parser.add_argument(
        "--tokenizer", help="its JSON file, by default one in TOKENIZER_DIR"
    )
    parser.add_argument(
        "--end-id", type=int, default=PACKING_END_ID, help="ends each document"
    )
    parser.add_argument(
        "--capacity", type=int, default=packing.CAPACITY, help="ids in a sequence"
    )
    args = parser.parse_args(argv)
    args.tokenizer = args.tokenizer or resolve_tokenizer_path()
    for name, count in write_corpus(build_session(), **vars(args)).items():
        print(f"{name}: {count}")


def _apply_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, folder: str
) -> DataFrame:
    docs = table(spark, data_dir, "documents")
    for name, stage in stages:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs


if __name__ == "__main__":
    main()
