"""Test the toxicity language models, their calibration and their held-out accuracy."""

import random
import zlib
from itertools import batched
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    random_words,
    make_docs_with_conflicting_columns,
)
from tests.support import assert_same_rows, rows
from tickwarden.llm import queries, toxicity
from tickwarden.llm.kneser_ney import BigramModels, Calibration, log_probabilities

# Synthetic placeholders for an insult and for a stem shared by related insults.
INSULT, STEM = "blargh", "zork"


def make_labels_df(spark, records):
    labels = [
        (doc_id, None if label is None else str(label)) for doc_id, label in records
    ]
    return make_docs_df(spark, labels).select(
        "doc_id", F.col("text").cast("int").alias("toxic")
    )


def make_synthetic_words(rng, count, length):
    """Generate random lowercase words as placeholders for insults and jargon."""
    return ["".join(rng.choices(ascii_lowercase, k=length)) for _ in range(count)]


def mix_with_neutral_words(rng, words=()):
    mixed = [*random_words(rng, 60, 500), *words]
    return " ".join(rng.sample(mixed, len(mixed)))


def train_model(spark, toxic, non_toxic, **options):
    docs = list(enumerate(toxic + non_toxic))
    labels = [(doc_id, int(doc_id < len(toxic))) for doc_id, _ in docs]
    return toxicity.train(
        make_docs_df(spark, docs), make_labels_df(spark, labels), **options
    )


def score_texts(spark, texts, model):
    scored_df = toxicity.with_toxicity_score(
        make_docs_df(spark, list(enumerate(texts))), model
    )
    return np.array([score for _, score in sorted(rows(scored_df, "doc_id", "score"))])


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)

    def make_text(is_toxic):
        insults = [
            rng.choice([INSULT, f"{STEM}{rng.randrange(10**6)}"]) for _ in range(3)
        ]
        words = random_words(rng, 80, 500) + insults * is_toxic
        return " ".join(rng.sample(words, len(words)))

    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    docs = [(doc_id, make_text(label)) for doc_id, label in labels] + [
        (300, None),
        (None, "x"),
        (301, "y"),
    ]
    edge_case_labels = [(300, 1), (301, None), (None, 1), (0, 0), (999, 1)]
    return toxicity.train(
        make_docs_df(spark, docs * 2), make_labels_df(spark, labels + edge_case_labels)
    )


def test_probabilities_sum_to_one_and_match_kneser_ney_formula():
    counts = np.array(
        [[[4, 0, 0], [1, 0, 0], [0, 0, 0]], [[2, 2, 0], [0, 0, 0], [0, 0, 0]]]
    )
    probs = np.exp(log_probabilities(counts))
    assert probs.sum(axis=2) == pytest.approx(np.ones((2, 3)))
    backoff_probs = (np.array([2 - 0.75, 1 - 0.75, 0]) + 2 * 0.75 / 3) / 3
    assert probs[0, 0] == pytest.approx(
        np.array([3.25 / 4, 0, 0]) + 0.75 / 4 * backoff_probs
    )
    assert probs[1, 1] == pytest.approx(backoff_probs)


def test_large_vocabulary_does_not_require_dense_bigram_matrix():
    vocab_size = 10**6
    bigram_ids = (vocab_size - 1) * vocab_size + np.arange(vocab_size)
    models = BigramModels.fit(
        bigram_ids[[0, -1]], np.array([[4, 0], [2, 2]]), vocab_size
    )
    non_toxic, toxic = np.exp(models.log_probabilities(bigram_ids))
    assert [non_toxic.sum(), toxic.sum()] == pytest.approx([1, 1])
    backoff_prob = (1 - 0.75) / 2 + 0.75 / vocab_size
    assert non_toxic[-1] == pytest.approx(0.75 / 4 * backoff_prob)
    assert toxic[-1] == pytest.approx(1.25 / 4 + 1.5 / 4 * backoff_prob)


def test_calibration_pools_adjacent_violators_and_is_strictly_increasing():
    curve = Calibration.fit(np.arange(6.0), np.array([0, 0, 1, 0, 1, 1]))
    assert curve.score(np.array([0.5, 2.5, 9])) == pytest.approx([0, 0.5, 1], abs=0.02)
    assert (np.diff(curve.score(np.linspace(-3, 8, 50))) > 0).all()


def test_detects_unseen_word_forms_and_scores_edge_cases_within_bounds(spark, model):
    neutral = " ".join(random_words(random.Random(1), 40, 500))
    toxic_tail_text = f"{neutral} " * 3000 + f"{INSULT} {neutral[:20]} " * 20_000
    toxic = [
        f"{neutral} {INSULT.upper()}, w1 {INSULT}!",
        f"{STEM}ish {neutral} {STEM}ing",
        toxic_tail_text,
    ]
    records = [
        *enumerate(toxic + [neutral, *EDGE_CASE_TEXTS]),
        (None, neutral),
        (3, neutral),
    ]
    docs_df = make_docs_with_conflicting_columns(spark, records, "score")
    scores = dict(rows(toxicity.with_toxicity_score(docs_df, model), "text", "score"))
    assert (
        all(0 <= score <= 1 for score in scores.values())
        and scores[None] == scores[""] == 0
    )
    assert_same_rows(
        rows(toxicity.drop_toxic(docs_df, model), "doc_id", "text"), records[3:]
    )
    assert rows(toxicity.with_toxicity_score(make_docs_df(spark, []), model)) == []


def test_prefixes_occurring_in_same_documents_collapse_to_one_stem(spark):
    rng = random.Random(3)
    toxic = [mix_with_neutral_words(rng, [INSULT * 3]) for _ in range(20)]
    model = train_model(spark, toxic, [mix_with_neutral_words(rng) for _ in range(20)])
    assert len(model.vocabulary.stems) == 1


def test_detects_every_word_in_large_lexicon(spark):
    rng = random.Random(2)
    lexicon = make_synthetic_words(rng, 1500, 10)
    occurrences = [word for _ in range(9) for word in rng.sample(lexicon, len(lexicon))]
    toxic = [
        mix_with_neutral_words(rng, insults) for insults in batched(occurrences, 6)
    ]
    model = train_model(
        spark, toxic, [mix_with_neutral_words(rng) for _ in range(4500)]
    )
    scores = score_texts(
        spark, [mix_with_neutral_words(rng, [word] * 6) for word in lexicon], model
    )
    assert np.count_nonzero(scores >= toxicity.TOXICITY_THRESHOLD) == len(lexicon)
    assert score_texts(spark, [mix_with_neutral_words(rng)], model) < 0.1


def test_detects_rare_insults_among_many_more_frequent_stems(spark):
    rng = random.Random(4)
    jargon = make_synthetic_words(rng, 7000, 12)
    rare_insults = make_synthetic_words(rng, 10, 8)
    toxic = [mix_with_neutral_words(rng, [word] * 3) for word in rare_insults * 6]
    toxic += [mix_with_neutral_words(rng, jargon) for _ in range(7)]
    non_toxic = [mix_with_neutral_words(rng, jargon * (i < 28)) for i in range(268)]
    model = train_model(spark, toxic, non_toxic)
    scores = score_texts(
        spark, [mix_with_neutral_words(rng, [word] * 3) for word in rare_insults], model
    )
    assert np.count_nonzero(scores >= toxicity.TOXICITY_THRESHOLD) == len(rare_insults)
    assert score_texts(spark, [mix_with_neutral_words(rng)], model) < 0.1


def test_learns_stem_from_only_two_toxic_documents(spark):
    rng = random.Random(5)
    toxic = [mix_with_neutral_words(rng, [INSULT]) for _ in range(2)]
    model = train_model(spark, toxic, [mix_with_neutral_words(rng) for _ in range(200)])
    assert len(model.vocabulary.stems) == 1


def test_scores_stay_calibrated_when_a_class_is_downsampled(spark):
    rng = random.Random(6)

    def make_borderline_text():
        return f"{mix_with_neutral_words(rng)} {STEM}"

    toxic = [make_borderline_text() for _ in range(300)]
    non_toxic = [make_borderline_text() for _ in range(600)] + [
        mix_with_neutral_words(rng) for _ in range(3000)
    ]
    models = (
        train_model(spark, toxic, non_toxic, max_examples=limit)
        for limit in (3600, 400)
    )
    full_score, sampled_score = (
        score_texts(spark, [make_borderline_text()], model)[0] for model in models
    )
    assert [full_score, sampled_score] == pytest.approx([1 / 3, 1 / 3], abs=0.1)


@pytest.mark.parametrize("marks", [[], [(1, 1)]], ids=["no label", "one class"])
def test_missing_class_warns_and_drops_no_documents(spark, marks):
    docs_df = make_docs_df(spark, [(1, INSULT), (2, None)])
    with pytest.warns(UserWarning, match="both"):
        untrained_model = toxicity.train(docs_df, make_labels_df(spark, marks))
    assert toxicity.drop_toxic(docs_df, untrained_model).count() == 2


def test_held_out_precision_and_recall_meet_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).join(
        queries.table(spark, data_dir, "labels"), "doc_id"
    )
    actual = rows(scored_df, "doc_id", "held_out", "predicted", "toxic")
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, held_out, *_ in actual
    )
    predicted, toxic = np.array([row[2:] for row in actual if row[1]], bool).T
    assert toxic[predicted].mean() > 0.95 and predicted[toxic].mean() > 0.85


def test_held_out_labels_do_not_affect_scores(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.01"
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    flipped_label = F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df = queries.table(spark, str(data_dir), "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    before, after = (
        rows(queries.toxicity_scores(spark, str(path))) for path in (data_dir, tmp_path)
    )
    assert_same_rows(after, before)
