"""Two Kneser-Ney bigram models with a shared backoff, and calibration of their likelihood ratio."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

DISCOUNT = 0.75
# Weight of the uncalibrated margin in the score, used to break ties left by calibration.
_TIE_BREAK = 0.02


@dataclass(frozen=True)
class BigramModels:
    """One bigram model per class. Bigrams are encoded as ``previous token * size + token``.

    Each class assigns probability to its observed bigrams from their discounted counts. The
    remaining mass goes to a shared backoff distribution based on continuation counts: the number of
    contexts a token appears in across both classes. A rare expression unseen in one class therefore
    still gets a probability there that reflects the diversity of its contexts.

    Only the ``seen`` bigrams are stored. ``own`` holds discounted probabilities by class and seen
    bigram, ``freed`` holds backoff weights by class and previous token, and ``backoff`` holds
    continuation probabilities by token.
    """

    seen: np.ndarray
    own: np.ndarray
    freed: np.ndarray
    backoff: np.ndarray

    @classmethod
    def fit(cls, bigrams: np.ndarray, counts: np.ndarray, size: int) -> Self:
        """Fit from bigrams in ascending order, ``counts[class, bigram]`` and the vocabulary size."""
        previous, token = np.divmod(bigrams, size)
        continuation_counts = np.bincount(token[counts.any(axis=0)], minlength=size)
        continuation_probs, leftover_mass = _discount(
            continuation_counts, np.zeros(size, np.int64), 1
        )
        discounted_probs, backoff_weights = zip(
            *(_discount(class_counts, previous, size) for class_counts in counts)
        )
        return cls(
            bigrams,
            np.stack(discounted_probs),
            np.stack(backoff_weights),
            continuation_probs + leftover_mass / size,
        )

    def log_probabilities(self, bigrams: np.ndarray) -> np.ndarray:
        """Return the per-class log-probability of each bigram, including unseen bigrams."""
        previous, token = np.divmod(bigrams, len(self.backoff))
        probabilities = self.freed[:, previous] * self.backoff[token]
        indices = np.searchsorted(self.seen, bigrams)
        is_seen = indices < np.searchsorted(self.seen, bigrams, side="right")
        probabilities[:, is_seen] += self.own[:, indices[is_seen]]
        return np.log(probabilities)


def log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return the log-probability of each cell in a dense ``counts[class, previous, token]``."""
    n_classes, size, _ = counts.shape
    bigrams = np.arange(size**2)
    models = BigramModels.fit(bigrams, counts.reshape(n_classes, -1), size)
    return models.log_probabilities(bigrams).reshape(counts.shape)


def _discount(
    counts: np.ndarray, context: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the discounted conditional probabilities and each context's backoff weight."""
    total = np.bincount(context, counts, size)
    discounted_probs = np.maximum(counts - DISCOUNT, 0) / np.maximum(total, 1)[context]
    backoff_weights = (
        DISCOUNT * np.bincount(context, counts > 0, size) / np.maximum(total, 1)
    )
    return discounted_probs, np.where(total > 0, backoff_weights, 1)


@dataclass(frozen=True)
class Calibration:
    """Isotonic regression that maps a margin to the probability that a document is toxic."""

    margins: np.ndarray
    shares: np.ndarray

    @classmethod
    def fit(
        cls,
        margins: np.ndarray,
        labels: np.ndarray,
        class_weights: Sequence[float] = (1, 1),
    ) -> Self:
        """Fit with the pool adjacent violators algorithm (PAVA).

        ``class_weights`` gives the number of documents that each non-toxic and toxic example
        represents. With no examples, every margin maps to probability zero.
        """
        unique_margins, inverse = np.unique(margins, return_inverse=True)
        weights = np.take(class_weights, labels.astype(int))
        margin_weights = np.bincount(inverse, weights)
        pools = []
        for margin, toxic_weight, total_weight in zip(
            unique_margins, np.bincount(inverse, labels * weights), margin_weights
        ):
            low = margin
            while pools and pools[-1][2] * total_weight >= toxic_weight * pools[-1][3]:
                low, _, prev_toxic, prev_total = pools.pop()
                toxic_weight = toxic_weight + prev_toxic
                total_weight = total_weight + prev_total
            pools.append((low, margin, toxic_weight, total_weight))
        lows, highs, toxic_weight, total_weight = np.array(pools or [(0, 0, 0, 1)]).T
        return cls(
            np.column_stack([lows, highs]).ravel(),
            np.repeat(toxic_weight / total_weight, 2),
        )

    def score(self, margins: np.ndarray) -> np.ndarray:
        probabilities = np.interp(margins, self.margins, self.shares)
        return (1 - _TIE_BREAK) * probabilities + _TIE_BREAK * (
            1 + np.tanh(margins)
        ) / 2
