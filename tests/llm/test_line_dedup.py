"""Test line deduplication against an in-memory reference, and the accuracy of its Bloom filters."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_docs_df,
    make_docs_with_conflicting_columns,
)
from tests.support import assert_same_rows, rows
from tickwarden.llm.bloom import find_duplicate_candidates
from tickwarden.llm.line_dedup import remove_repeated_lines
from tickwarden.plans.scratch import checkpoint


def reference_line_dedup(records, min_documents, min_chars, keep_first):
    def normalize(line):
        return line.encode().strip().lower().decode()

    positions_by_line = defaultdict(list)
    for doc_id, text in records:
        for line_no, line in enumerate((text or "").split("\n")):
            positions_by_line[normalize(line)].append((doc_id, line_no))

    def should_keep(line, position):
        positions = positions_by_line[normalize(line)]
        is_rare = len({doc_id for doc_id, _ in positions}) < min_documents
        return (
            is_rare
            or len(normalize(line)) < min_chars
            or (keep_first and position == min(positions))
        )

    for doc_id, text in records:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line_no, line in enumerate(lines)
            if should_keep(line, (doc_id, line_no))
        ]
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


@pytest.mark.parametrize(
    "rule", [(10, 1, False), (2, 2, True)], ids=["drop all", "keep first"]
)
def test_line_dedup_matches_reference(any_scale, rule):
    rng = random.Random(0)
    common_lines = [
        "Menu",
        " MENU\t",
        "menu\r",
        "\vmenu\f",
        "É",
        "é",
        " menu",
        "",
        " ",
        "x",
    ]

    def make_line():
        return rng.choice(
            [rng.choice(common_lines), f"line {int(rng.paretovariate(0.4))}"]
        )

    texts = [
        "\n".join(make_line() for _ in range(rng.randrange(9))) for _ in range(150)
    ]
    records = list(enumerate(texts + EDGE_CASE_TEXTS))
    records += records[:12] + [(999, "only\n" * 20)] * 12
    deduped_df = remove_repeated_lines(make_docs_df(any_scale, records), *rule)
    assert_same_rows(rows(deduped_df), list(reference_line_dedup(records, *rule)))


def test_handles_long_text_null_id_and_conflicting_columns(spark):
    long_text = "\n".join(f"own {i}\nshared" for i in range(50_000))
    docs_df = make_docs_with_conflicting_columns(
        spark, [(1, long_text), (None, "shared\nshared")], "n_lines"
    )
    deduped_df = remove_repeated_lines(docs_df, min_documents=2, keep_first=True)
    assert deduped_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "n_lines",
        "n_dropped",
    ]
    expected = [
        (1, long_text.replace("\nshared", ""), 50_000, "mine"),
        (None, "shared", 1, "mine"),
    ]
    assert_same_rows(
        rows(deduped_df, "doc_id", "text", "n_dropped", "numbers"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_repeated_lines(make_docs_df(spark, []))) == []


def test_bloom_filters_flag_all_cross_partition_duplicates_with_few_false_positives(
    any_scale,
):
    value = F.col("id") % 49_000
    hashes_df = checkpoint(
        any_scale.range(0, 50_000, 1, 4).withColumn("hash", F.xxhash64(value))
    )
    counts = dict(
        rows(find_duplicate_candidates(hashes_df).groupBy(value < 1000).count())
    )
    assert counts[True] == 2000 and counts[False] < 48_000 * 0.02
