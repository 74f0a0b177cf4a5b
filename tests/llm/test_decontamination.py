"""Test greedy string tiling and the seed join against brute-force reference implementations."""

import random
import re

import hypothesis
import numpy as np
from hypothesis import strategies as st

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_docs_df,
    random_words,
    make_docs_with_conflicting_columns,
)
from tests.support import assert_same_rows, rows
from tickwarden.llm import queries
from tickwarden.llm.decontamination import (
    LeakRule,
    drop_contaminated,
    find_leaks,
    mark_contaminated,
)
from tickwarden.llm.tiling import find_tiles
from tickwarden.llm.words import mix64


def reference_tiling(item, doc, min_match):
    item, doc, tiles = list(item), list(doc), []

    def match_at(i, j):
        length = 0
        while (
            i + length < len(item)
            and j + length < len(doc)
            and item[i + length] == doc[j + length]
        ):
            length += 1
        return -length, i, j

    while item and doc:
        neg_length, i, j = min(
            match_at(i, j) for i in range(len(item)) for j in range(len(doc))
        )
        if (length := -neg_length) < min_match:
            break
        item[i : i + length], doc[j : j + length] = [-1] * length, [-2] * length
        tiles.append((i, j, length))
    return tiles


def make_benchmark_df(spark, records):
    return make_docs_df(spark, records).withColumnRenamed("doc_id", "item_id")


@hypothesis.settings(deadline=None, database=None, max_examples=400)
@hypothesis.given(*[st.lists(st.integers(0, 2), max_size=25)] * 2, st.integers(1, 4))
def test_karp_rabin_tiling_matches_reference(item, doc, min_match):
    hashed = (mix64(np.array(words, np.uint64)) for words in (item, doc))
    assert find_tiles(*hashed, min_match) == reference_tiling(item, doc, min_match)


def test_seed_join_finds_all_pairs_despite_common_phrases(any_scale):
    rng = random.Random(0)
    rule = LeakRule(min_match=3, min_coverage=0.6)
    common_phrase = "which of these is".split()
    items = [common_phrase + random_words(rng, rng.randrange(12), 4) for _ in range(25)]
    docs = [
        random_words(rng, rng.randrange(25), 4) + common_phrase * (n % 2)
        for n in range(40)
    ]
    expected = [
        (doc_id, item_id, coverage)
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
        if (
            coverage := sum(tile[2] for tile in reference_tiling(item, doc, 3))
            / len(item)
        )
        >= 0.6
    ]
    docs_df = make_docs_df(any_scale, enumerate(map(" ".join, docs)))
    leaks_df = find_leaks(
        docs_df, make_benchmark_df(any_scale, enumerate(map(" ".join, items))), rule
    )
    assert 50 < len(expected) < 900
    assert_same_rows(rows(leaks_df, "doc.doc_id", "item_id", "coverage"), expected)


def test_detects_reordered_uppercased_and_embedded_items_among_edge_cases(spark):
    # A synthetic benchmark question.
    parts = [
        "Quelle est la capitale",
        "of the écarlate island realm",
        "when rivers run north",
    ]
    filler = " ".join(random_words(random.Random(1), 200_000))
    contaminated = [
        (1, f"{parts[2]}. Aside. {parts[0]}; more: {parts[1]}"),
        (2, "«" + "!! ".join(" ".join(parts).upper().split()) + "…»"),
        (None, f"{filler} {' '.join(parts)}"),
    ]
    clean = [(1, f"{parts[0]} {parts[0]}"), *enumerate([filler, *EDGE_CASE_TEXTS], 10)]
    docs_df = make_docs_with_conflicting_columns(
        spark, contaminated + contaminated[:1] + clean, "coverage"
    )
    benchmark_df = make_benchmark_df(
        spark, [(8, " ".join(parts)), (7, ", ".join(parts))] * 2 + [(9, None), (3, "a")]
    )
    marked_df = mark_contaminated(docs_df, benchmark_df)
    expected = [
        (doc_id, True, 2, 7, 1.0) for doc_id, _ in contaminated + contaminated[:1]
    ]
    expected += [(doc_id, False, 0, None, None) for doc_id, _ in clean]
    actual = rows(marked_df, "doc_id", "contaminated", "n_items", "item_id", "coverage")
    assert_same_rows(actual, expected)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, "coverage"]
    assert_same_rows(rows(clean_df, "doc_id", "text"), clean)


def test_handles_empty_documents_or_benchmark(spark):
    records = [(1, "one two three four five")]
    assert (
        rows(
            drop_contaminated(
                make_docs_df(spark, records), make_benchmark_df(spark, [])
            )
        )
        == records
    )
    assert (
        rows(
            drop_contaminated(
                make_docs_df(spark, []), make_benchmark_df(spark, records)
            )
        )
        == []
    )


def test_query_flags_sample_documents_containing_benchmark_items(spark, data_root):
    data_dir = str(data_root / "sf0.01")

    def load_normalized_texts(table_name, id_col):
        texts = rows(queries.table(spark, data_dir, table_name), id_col, "text")
        return {key: " ".join(re.findall(r"\w+", text.lower())) for key, text in texts}

    items = load_normalized_texts("benchmark", "item_id").values()
    docs = load_normalized_texts("documents", "doc_id").items()
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in docs]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_same_rows(
        rows(queries.benchmark_leaks(spark, data_dir), "doc_id", "contaminated"),
        expected,
    )
