"""Test near-duplicate detection against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_docs_df,
    random_words,
    make_docs_with_conflicting_columns,
)
from tests.support import assert_same_rows, rows, settings
from tickwarden.llm import near_dedup, queries
from tickwarden.llm.components import LINKS_PER_TASK, connected_components
from tickwarden.llm.minhash import Banding, Similarity
from tickwarden.llm.ragged import RaggedArray

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def shingle_set(text, width):
    words = re.findall(r"[^ \t-\r]+", (text or "").translate(LOWER))
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


def reference_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def reference_near_dedup(records, width):
    shingle_sets = [(doc_id, shingle_set(text, width)) for doc_id, text in records]
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(shingle_sets, 2)
        if None not in (id_a, id_b)
        and not a.isdisjoint(b)
        and 5 * len(a & b) >= 4 * len(a | b)
    ]
    component = reference_connected_components(
        [doc_id for doc_id, _ in shingle_sets], edges
    )
    return [
        (doc_id, len(shingles), component[doc_id], component[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def apply_random_edits(words, rng, num_edits):
    words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return words


def make_edge_case_corpus():
    """Build variants above and below the threshold, an edit chain and partly overlapping texts."""
    rng = random.Random(1)
    base = random_words(rng, 120)
    passage = random_words(rng, 60)
    texts = [apply_random_edits(base, rng, rng.randint(0, 4)) for _ in range(60)]
    texts += [apply_random_edits(text, rng, 1) for text in texts[:30]]
    texts += [passage + random_words(rng, rng.randint(3, 50)) for _ in range(60)]
    texts.append(random_words(rng, 100))
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], rng, 2))
    texts = (
        [" ".join(text) for text in texts]
        + EDGE_CASE_TEXTS * 2
        + ["Two  Words", "two\twords\n"]
    )
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


def test_components_match_all_pairs_reference(any_scale):
    records = make_edge_case_corpus()
    actual_df = near_dedup.find_near_duplicates(
        make_docs_df(any_scale, records), Similarity(4)
    )
    assert_same_rows(rows(actual_df), reference_near_dedup(records, 4))


def test_query_matches_all_pairs_reference_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    records = rows(queries.table(spark, data_dir, "documents"), "doc_id", "text")
    assert_same_rows(
        rows(queries.near_duplicates(spark, data_dir)), reference_near_dedup(records, 4)
    )


def test_threshold_is_inclusive_and_edge_case_rows_are_handled(spark):
    rng = random.Random(2)
    words, other_words, long_doc = (
        random_words(rng, count) for count in (104, 104, 200_000)
    )
    records = [
        *enumerate(
            [
                words,
                words[:84],
                other_words,
                other_words[:83],
                long_doc,
                [*long_doc[:-1], "end"],
            ]
        ),
        (5, long_doc),
        (5, long_doc),
        (None, words),
    ]
    docs_df = make_docs_with_conflicting_columns(
        spark, [(doc_id, " ".join(doc)) for doc_id, doc in records], "kept"
    )
    deduped_df = near_dedup.drop_near_duplicates(docs_df)
    assert deduped_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, "kept"]
    assert_same_rows(rows(deduped_df, "doc_id"), [(0,), (2,), (3,), (4,), (None,)])


def test_empty_input_returns_no_rows(spark):
    assert rows(near_dedup.find_near_duplicates(make_docs_df(spark, []))) == []


def test_half_band_collision_rate_matches_independent_minhashes():
    rng = np.random.default_rng(0)
    banding = Banding()
    num_pairs = 3000
    unions = rng.integers(0, 2**64, (num_pairs, 50), np.uint64)
    left, right = (
        banding.halves(RaggedArray.of_lengths(shingles.ravel(), np.full(num_pairs, 45)))
        for shingles in (unions[:, :45], unions[:, 5:])
    )
    collisions = (left == right).sum(axis=1)
    assert collisions.min() >= 2
    assert collisions.mean() == pytest.approx(20 * 0.8**3, rel=0.02)
    assert collisions.var() == pytest.approx(20 * 0.8**3 * (1 - 0.8**3), rel=0.1)


def test_banding_adapts_to_lower_similarity_threshold():
    assert Banding.for_similarity(Similarity()) == Banding() and Banding().tables == 190
    assert Banding.for_similarity(Similarity(percent=60)).miss_rate(0.6) <= 2e-5


@pytest.mark.parametrize(
    "links_per_task", ["0", "1000"], ids=["star steps", "one task"]
)
def test_connected_components_handles_path_star_and_self_loops(spark, links_per_task):
    path = random.Random(3).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((900, leaf) for leaf in range(100, 200)),
        (7, 7),
        (500, 500),
    ]
    edges_df = spark.createDataFrame(
        pa.table(list(map(list, zip(*edges))), ["one", "other"])
    )
    with settings(spark, {LINKS_PER_TASK: links_per_task}):
        actual = rows(connected_components(edges_df))
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_same_rows(
        actual, [(node, root) for node, root in expected.items() if node != root]
    )
