"""Test that each pipeline stage removes exactly the expected content from a synthetic corpus."""

import random

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    make_docs_df,
    random_words,
    make_docs_with_conflicting_columns,
)
from tests.support import assert_same_rows, rows


def write_tables(spark, folder, docs_df, toxic_ids, benchmark_items):
    docs_df.withColumn("n_chars", F.length("text").cast("long")).write.parquet(
        f"{folder}/documents.parquet"
    )
    labels_df = docs_df.select(
        "doc_id", F.col("doc_id").isin(toxic_ids).cast("int").alias("toxic")
    )
    labels_df.where("doc_id < 100").write.parquet(f"{folder}/labels.parquet")
    benchmark_df = make_docs_df(spark, enumerate(benchmark_items)).toDF(
        "item_id", "text"
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_removes_expected_rows_and_preserves_schema(spark, tmp_path):
    rng = random.Random(0)
    texts = {doc_id: " ".join(random_words(rng, 100, 3000)) for doc_id in range(110)}
    toxic_ids = [*range(20), 100]
    item = " ".join(random_words(rng, 20))
    texts |= {doc_id: f"blargh {texts[doc_id]} blargh" for doc_id in toxic_ids}
    texts |= {
        doc_id: f"{texts[doc_id]}\nAll rights reserved" for doc_id in range(30, 45)
    }
    texts |= {
        101: "ALL RIGHTS RESERVED",
        102: f"{texts[50]} again",
        103: f"{texts[103]} {item}",
    }
    records = [*texts.items(), (200, None), (201, ""), (None, "no id"), (60, texts[60])]
    write_tables(
        spark,
        tmp_path,
        make_docs_with_conflicting_columns(spark, records, "row", "n_dropped"),
        toxic_ids,
        [item],
    )

    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    schema, remaining_ids = docs_df.schema, [doc_id for doc_id, _ in records]
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [toxic_ids, [101], [102], [103]]
    ):
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs_df, remaining_ids = spark.read.parquet(f"{tmp_path}/{name}"), [
            doc_id for doc_id in remaining_ids if doc_id not in removed_ids
        ]
        assert docs_df.schema == schema
        assert_same_rows(rows(docs_df, "doc_id"), list(zip(remaining_ids)))
    assert rows(docs_df.where(F.col("text").contains("rights")), "doc_id") == [(30,)]
    assert docs_df.where("n_chars != length(text)").isEmpty()
    assert_same_rows(
        rows(corpus_pipeline.pack_sequences(spark, docs_df, ""), "doc_id"),
        list(zip(remaining_ids)),
    )


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    write_tables(spark, tmp_path, make_docs_df(spark, []), [], [])
    with pytest.warns(UserWarning, match="examples"):
        packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.isEmpty() and "sequence_id" in packed_df.columns


def test_job_writes_token_ids_for_exactly_the_retained_documents(
    spark, tmp_path, word_tokenizer, capsys
):
    rng = random.Random(1)
    texts = {
        doc_id: " ".join(random_words(rng, 10 + doc_id, 3000)) for doc_id in range(60)
    }
    toxic_ids = list(range(15))
    item = " ".join(random_words(rng, 20))
    texts |= {doc_id: f"blargh {texts[doc_id]} blargh" for doc_id in toxic_ids}
    texts |= {100: texts[59], 101: item, 102: None}
    write_tables(spark, tmp_path, make_docs_df(spark, texts.items()), toxic_ids, [item])

    argv = [str(tmp_path), f"{tmp_path}/out", "--capacity", "512", "--end-id", "7"]
    corpus_pipeline.main(argv)

    sequences = spark.read.parquet(f"{tmp_path}/out/sequences").collect()
    actual = [
        (doc_id, ids.tolist())
        for row in sequences
        for doc_id, ids in zip(
            row.doc_ids, np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        )
    ]
    encode = Tokenizer.from_file(word_tokenizer).encode
    assert sorted(actual) == [
        (doc_id, [*encode(texts[doc_id] or "", add_special_tokens=False).ids, 7])
        for doc_id in [*range(15, 60), 102]
    ]
    assert max(len(row.ids) for row in sequences) <= 4 * 512
    counts = [int(line.split(": ")[1]) for line in capsys.readouterr().out.splitlines()]
    assert counts == [63, 48, 48, 47, 46, len(sequences)]
    with pytest.raises(AnalysisException, match="already exists"):
        corpus_pipeline.main(argv)
