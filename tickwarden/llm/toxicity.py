"""Toxicity scoring with class-conditional Kneser-Ney language models.

One model is fitted to toxic documents and one to non-toxic ones. A text's margin is its per-word
log-likelihood ratio under the two, and its score is that margin calibrated by cross-validation.

Toxic text consists mostly of neutral words, whose frequency noise would overwhelm the signal from
the few informative ones. The vocabulary is therefore limited to stems (words and word prefixes)
that are significantly more common in one class. All other words map to one out-of-vocabulary token.
"""

import warnings
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.llm.kneser_ney import BigramModels, Calibration
from tickwarden.llm.ragged import RaggedArray, ragged_ranges
from tickwarden.llm.rows import row_key, coalesce_text
from tickwarden.llm.tasks import Batches, map_batches, make_text_udf, rechunk_batches
from tickwarden.llm.words import Words, hash_ranges, hash_shingles
from tickwarden.plans.joins import size_aware_join
from tickwarden.plans.scratch import checkpoint

TOXICITY_THRESHOLD = 0.7
_SHORTEST_STEM, _LONGEST_STEM = 3, 12
_OOV_TOKEN = 0
_NUM_FOLDS = 3
# With enough examples any difference is significant, so also require this class frequency ratio.
_MIN_RATIO = 2


@dataclass(frozen=True)
class Vocabulary:
    """Stem hashes, ordered from least to most discriminative. Token ids start at one."""

    stems: np.ndarray

    @property
    def size(self) -> int:
        return len(self.stems) + 1

    def bigrams(self, texts: pa.Array) -> RaggedArray:
        """Encode each word as ``previous token * size + token``, using its most discriminative stem."""
        words, stems = _extract_stems(texts)
        stem_tokens = _lookup_indices(self.stems, stems.values) + 1
        tokens = np.maximum.reduceat(stem_tokens, stems.offsets[:-1]).take(words.values)
        prev_tokens = np.concatenate([[_OOV_TOKEN], tokens])
        prev_tokens[words.offsets] = _OOV_TOKEN
        return RaggedArray(prev_tokens[:-1] * self.size + tokens, words.offsets)


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier. ``models`` holds the non-toxic class first and the toxic class second."""

    vocabulary: Vocabulary
    models: BigramModels
    calibration: Calibration

    def score(self, texts: pa.Array) -> np.ndarray:
        bigrams = self.vocabulary.bigrams(texts)
        return self.calibration.score(_compute_margins(bigrams, self.models)) * (
            bigrams.lengths > 0
        )


def train(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int = 25_000,
    min_g_statistic: float = 15.0,
) -> ToxicityModel:
    """Fit both models to the documents labelled 0 or 1 in ``labels_df`` (``doc_id``, ``toxic``).

    Samples at most ``max_examples`` documents per class by hash, then removes exact duplicates and
    most near-duplicates. Vocabulary stems need a G statistic of at least ``min_g_statistic``. Only
    observed bigrams are counted, so the sample bounds the model's size. Scores are calibrated to
    the class distribution of all labelled documents, not just the sample.

    Null labels and ids are ignored, and an id with conflicting labels is treated as toxic. If either
    class has no examples, warns and returns a model that scores no text as toxic.
    """
    matched_labels_df = _get_matched_labels(docs_df, labels_df)
    examples_df = _sample_examples(docs_df, matched_labels_df, max_examples)
    class_counts = dict(examples_df.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        warnings.warn("toxicity needs both toxic and ordinary examples", stacklevel=2)
        empty_calibration = Calibration.fit(np.zeros(0), np.zeros(0))
        empty_models = BigramModels.fit(
            np.zeros(0, np.int64), np.zeros((2, 0), np.int64), 1
        )
        return ToxicityModel(
            Vocabulary(np.zeros(0, np.uint64)), empty_models, empty_calibration
        )
    vocabulary = _select_vocabulary(examples_df, class_counts, min_g_statistic)
    observed_bigrams, counts = _count_bigrams(examples_df, vocabulary)
    class_weights = _compute_class_weights(matched_labels_df, max_examples)
    calibration = _calibrate(
        examples_df, vocabulary, observed_bigrams, counts, class_weights
    )
    models = BigramModels.fit(observed_bigrams, counts.sum(axis=0), vocabulary.size)
    return ToxicityModel(vocabulary, models, calibration)


def with_toxicity_score(
    docs_df: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add a toxicity score from 0 to 1 for each full text, replacing any existing ``output_col``.

    Requires no shuffle and depends only on the text. Null texts and texts without words score zero.
    """
    return docs_df.withColumn(output_col, _score_column(docs_df.sparkSession, model))


def drop_toxic(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return docs_df.where(_score_column(docs_df.sparkSession, model) < threshold)


def _score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)
    return make_text_udf(
        spark, lambda texts: broadcast_model.value.score(texts), "double"
    )(coalesce_text())


def _get_matched_labels(docs_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return one ``toxic`` label for each labelled ``doc_id`` that exists in ``docs_df``."""
    return checkpoint(
        labels_df.select("doc_id", F.col("toxic").cast("int"))
        .where(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs_df.select("doc_id").distinct(), "doc_id", "left_semi")
    )


def _compute_class_weights(labels_df: DataFrame, max_examples: int) -> list[float]:
    """Return each class's inverse sampling rate: labelled documents per sampled document."""
    class_counts = dict(labels_df.groupBy("toxic").count().collect())
    return [
        class_counts[label] / min(class_counts[label], max_examples) for label in (0, 1)
    ]


def _sample_examples(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int
) -> DataFrame:
    """Return the deduplicated training sample with columns ``text``, ``toxic`` and ``fold``."""
    class_dfs = (labels_df.where(F.col("toxic") == label) for label in (0, 1))
    non_toxic_df, toxic_df = (
        df.orderBy(F.xxhash64("doc_id")).limit(max_examples) for df in class_dfs
    )
    sampled_ids_df = F.broadcast(non_toxic_df.union(toxic_df))
    sample_df = docs_df.select("doc_id", coalesce_text()).join(sampled_ids_df, "doc_id")
    minhash_udf = make_text_udf(docs_df.sparkSession, _compute_minhash, "long")
    dedup_cols = {
        "doc": row_key(),
        "sketch": minhash_udf("text"),
        "row": F.monotonically_increasing_id(),
    }
    sample_df = checkpoint(sample_df.withColumns(dedup_cols))
    deduped_ids_df = sample_df.groupBy("sketch", "toxic").agg(
        F.min_by("row", "doc").alias("row")
    )
    fold = F.pmod("sketch", _NUM_FOLDS).alias("fold")
    return size_aware_join(
        sample_df, checkpoint(deduped_ids_df), "row", "left_semi"
    ).select("text", "toxic", fold)


def _select_vocabulary(
    examples_df: DataFrame, class_counts: dict[int, int], min_g_statistic: float
) -> Vocabulary:
    """Select the stems whose document frequency differs significantly between the classes."""
    toxic = F.col("toxic")
    non_toxic = F.col("ordinary")
    class_rates = toxic / class_counts[1], non_toxic / class_counts[0]
    significant_df = checkpoint(
        _compute_document_frequencies(examples_df)
        .withColumn(
            "evidence", _g_statistic(toxic, non_toxic, class_counts[1], class_counts[0])
        )
        .where(F.col("evidence") >= min_g_statistic)
        .where(F.greatest(*class_rates) >= _MIN_RATIO * F.least(*class_rates))
    )
    # A stem with the same counts as its prefix occurs in the same documents, so keep only the prefix.
    prefixes_df = significant_df.select(
        F.col("stem").alias("shorter"), "ordinary", "toxic"
    )
    pruned_df = significant_df.join(
        prefixes_df, prefixes_df.columns, "left_anti"
    ).select("stem", "evidence")
    ranked_stems = pruned_df.toArrow().sort_by(
        [("evidence", "ascending"), ("stem", "descending")]
    )
    return Vocabulary(ranked_stems["stem"].to_numpy().view(np.uint64))


def _compute_document_frequencies(examples_df: DataFrame) -> DataFrame:
    """Count the non-toxic (``ordinary``) and ``toxic`` documents that contain each stem.

    ``shorter`` is the hash of the longest stem that is a proper prefix of it, or zero if none is.
    """

    def count_partition(batches: Batches) -> Batches:
        for batch in rechunk_batches(batches):
            words, stems = _extract_stems(batch["text"])
            unique_stems, stem_codes = np.unique(
                stems.values.view(np.int64), return_inverse=True
            )
            prefixes = np.zeros_like(unique_stems)
            prefixes[stem_codes[1:]] = unique_stems[stem_codes[:-1]]
            prefixes[stem_codes[stems.offsets[:-1]]] = 0
            word_stems = RaggedArray(stem_codes, stems.offsets).take(words.values)
            doc_stem_pairs = pc.unique(
                np.repeat(words.owners() << 32, word_stems.lengths) | word_stems.values
            )
            doc_indices = doc_stem_pairs.to_numpy() >> 32
            stem_indices = doc_stem_pairs.to_numpy() & 0xFFFFFFFF
            packed_keys = 2 * stem_indices + batch["toxic"].to_numpy()[doc_indices]
            non_toxic, toxic = (
                np.bincount(packed_keys, minlength=2 * len(unique_stems))
                .reshape(-1, 2)
                .T
            )
            yield pa.record_batch(
                {
                    "stem": unique_stems,
                    "shorter": prefixes,
                    "ordinary": non_toxic,
                    "toxic": toxic,
                }
            )

    schema = "stem long, shorter long, ordinary long, toxic long"
    partial_counts_df = map_batches(
        examples_df.select("text", "toxic"), count_partition, schema
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("ordinary", "toxic"))
    return partial_counts_df.groupBy("stem", "shorter").agg(*sum_exprs)


def _g_statistic(
    toxic: Column, non_toxic: Column, num_toxic: int, num_non_toxic: int
) -> Column:
    """Return the G-test statistic for the null hypothesis of equal rates in both classes."""

    def log_likelihood(successes: Column, total: int) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / total)).otherwise(0)
            for count in (successes, total - successes)
        )

    unpooled_log_likelihood = log_likelihood(toxic, num_toxic) + log_likelihood(
        non_toxic, num_non_toxic
    )
    return 2 * (
        unpooled_log_likelihood
        - log_likelihood(toxic + non_toxic, num_toxic + num_non_toxic)
    )


def _count_bigrams(
    examples_df: DataFrame, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the observed bigrams in ascending order and their counts by fold, class and bigram."""
    num_groups = 2 * _NUM_FOLDS

    def count_partition(batches: Batches) -> Batches:
        for batch in rechunk_batches(batches):
            bigrams = vocabulary.bigrams(batch["text"])
            doc_group_ids = 2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy()
            packed_keys = bigrams.values * num_groups + np.repeat(
                doc_group_ids, bigrams.lengths
            )
            yield pa.record_batch(
                pc.value_counts(packed_keys).flatten(), names=["cell", "n"]
            )

    grouped_counts = map_batches(
        examples_df, count_partition, "cell long, n long"
    ).groupBy("cell")
    totals = grouped_counts.agg(F.sum("n").alias("n")).toArrow()
    bigrams, group_ids = np.divmod(totals["cell"].to_numpy(), num_groups)
    observed_bigrams, bigram_indices = np.unique(bigrams, return_inverse=True)
    counts = np.zeros((num_groups, len(observed_bigrams)), np.int64)
    counts[group_ids, bigram_indices] = totals["n"].to_numpy()
    return observed_bigrams, counts.reshape(_NUM_FOLDS, 2, len(observed_bigrams))


def _calibrate(
    examples_df: DataFrame,
    vocabulary: Vocabulary,
    observed_bigrams: np.ndarray,
    counts: np.ndarray,
    class_weights: list[float],
) -> Calibration:
    """Fit a calibration curve to the examples' out-of-fold margins."""
    fold_models = [
        BigramModels.fit(
            observed_bigrams, counts.sum(axis=0) - fold_counts, vocabulary.size
        )
        for fold_counts in counts
    ]
    broadcast_models = examples_df.sparkSession.sparkContext.broadcast(fold_models)

    def compute_holdout_margins(batches: Batches) -> Batches:
        for batch in rechunk_batches(batches):
            bigrams = vocabulary.bigrams(batch["text"])
            for fold, models in enumerate(broadcast_models.value):
                holdout_indices = np.flatnonzero(
                    (batch["fold"].to_numpy() == fold) & (bigrams.lengths > 0)
                )
                margins = _compute_margins(bigrams.take(holdout_indices), models)
                yield pa.record_batch(
                    {"margin": margins, "toxic": batch["toxic"].take(holdout_indices)}
                )

    margin_table = map_batches(
        examples_df, compute_holdout_margins, "margin double, toxic int"
    ).toArrow()
    return Calibration.fit(
        margin_table["margin"].to_numpy(),
        margin_table["toxic"].to_numpy(),
        class_weights,
    )


def _compute_margins(bigrams: RaggedArray, models: BigramModels) -> np.ndarray:
    dict_encoded = pa.array(bigrams.values).dictionary_encode()
    non_toxic_log_probs, toxic_log_probs = models.log_probabilities(
        dict_encoded.dictionary.to_numpy()
    )
    log_ratios = (toxic_log_probs - non_toxic_log_probs).take(
        dict_encoded.indices.to_numpy()
    )
    lengths = bigrams.lengths
    sums = np.bincount(bigrams.owners(), log_ratios, len(lengths))
    return sums / np.maximum(lengths, 1)


def _extract_stems(texts: pa.Array) -> tuple[RaggedArray, RaggedArray]:
    """Return each text's word indices and, per index, the hashes of that word and its prefixes."""
    words = Words.without_punctuation(texts)
    dict_encoded = pa.array(words.hashes().values).dictionary_encode()
    word_indices = dict_encoded.indices.to_numpy()
    word_positions = np.empty(len(dict_encoded.dictionary), np.int64)
    word_positions[word_indices] = np.arange(len(word_indices))
    starts = words.starts[word_positions]
    lengths = words.lengths[word_positions]
    prefix_counts = np.clip(
        lengths - _SHORTEST_STEM, 0, _LONGEST_STEM - _SHORTEST_STEM + 1
    )
    stem_lengths = ragged_ranges(
        np.full(len(starts), _SHORTEST_STEM), prefix_counts + 1
    )
    stem_lengths.values[stem_lengths.offsets[1:] - 1] = lengths
    hashes = hash_ranges(
        words.data, np.repeat(starts, prefix_counts + 1), stem_lengths.values
    )
    return RaggedArray(word_indices, words.offsets), RaggedArray(
        hashes, stem_lengths.offsets
    )


def _lookup_indices(value_set: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is missing."""
    return pc.index_in(values, value_set=pa.array(value_set)).fill_null(-1).to_numpy()


def _compute_minhash(texts: pa.Array) -> np.ndarray:
    """Compute a single MinHash value per text. Near-duplicates usually get the same value."""
    shingle_hashes = hash_shingles(
        Words.without_punctuation(texts).hashes(), 3, keep_short=True
    )
    return np.array(
        [row.min(initial=2**63 - 1) for row in shingle_hashes.rows()], np.int64
    )
