"""Test that block-based content IDs are equal if and only if the texts are equal."""

import random
import re
from collections import defaultdict

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_docs_df,
    make_docs_with_conflicting_columns,
)
from tests.support import assert_same_rows, executed_plan, rows, settings
from tickwarden.llm.exact_dedup import mark_exact_duplicates, assign_content_ids
from tickwarden.llm.ranks import rank_values


def reference_exact_dedup(records):
    ids_by_text = defaultdict(list)
    for doc_id, text in records:
        ids_by_text[text or ""].append(doc_id)
    for ids in ids_by_text.values():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        yield from ((doc_id, keep_id, len(ids), doc_id == keep_id) for doc_id in ids)


def test_duplicates_match_reference_regardless_of_block_boundaries(any_scale):
    rng = random.Random(0)
    texts = ["".join(rng.choices("ab", k=rng.randrange(8))) for _ in range(150)]
    texts += [
        "abab" * count + suffix
        for count in range(9)
        for suffix in ("", "a", "é", "\x00")
    ] * 2
    texts += ["a hot text"] * 100 + EDGE_CASE_TEXTS[:-1]
    records = [
        *enumerate(texts),
        (3, texts[3]),
        (4, "another text"),
        (None, "a"),
        (None, "lone"),
    ]
    marked_df = mark_exact_duplicates(make_docs_df(any_scale, records), block_bytes=5)
    assert_same_rows(rows(marked_df.drop("text")), list(reference_exact_dedup(records)))


def test_distinguishes_long_texts_differing_by_one_byte_and_preserves_columns(spark):
    text = "é" * 100_000
    records = enumerate([text, text[:50_000] + "è" + text[50_001:], text + " ", text])
    marked_df = mark_exact_duplicates(
        make_docs_with_conflicting_columns(spark, records, "kept", "identity"),
        block_bytes=30_001,
    )
    assert marked_df.columns[2:] == [
        *CONFLICTING_COLUMNS,
        "identity",
        "keep_id",
        "group_size",
        "kept",
    ]
    assert sorted(rows(marked_df, "doc_id", "keep_id")) == [
        (0, 3),
        (1, 1),
        (2, 2),
        (3, 3),
    ]
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", executed_plan(marked_df)
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(mark_exact_duplicates(make_docs_df(spark, []))) == []


def test_content_ids_are_independent_of_partitioning(spark):
    docs_df = make_docs_df(spark, enumerate(["abc", "abcd", "b", "abcd", "", "cdab"]))
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, no_coalesce_conf):
        repartitioned_rows = assign_content_ids(
            docs_df.repartition(5), block_bytes=2
        ).collect()
    assert_same_rows(
        repartitioned_rows, assign_content_ids(docs_df, block_bytes=2).collect()
    )


def test_ranking_splits_skewed_value_across_partitions(spark):
    id_col = F.col("id")
    skewed_df = spark.range(9000).withColumn(
        "value", F.when(id_col % 3 == 0, 7).otherwise(id_col % 500)
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_df = rank_values(skewed_df, lambda _: F.lit(1))
        partition_sizes = rows(
            ranked_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    expected_df = skewed_df.select("id", F.rank().over(Window.orderBy("value")) - 1)
    assert_same_rows(rows(ranked_df), rows(expected_df))
    assert max(partition_sizes)[0] < 2000
