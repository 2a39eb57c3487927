"""Weak supervision for text quality: labeling functions, and a model that estimates their accuracy without labels."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from nearlab.llm.text_signals import TextBatch

MAX_STEPS, CONVERGED = 200, 1e-9
# Junk comes in many kinds, so no single defect is expected in more than this fraction of it. Passing one labeling
# function is therefore only weak evidence that a text is good.
MAX_SINGLE_DEFECT_JUNK_RATE = 0.5
# Every heuristic has false positives in some language or genre, so a text needs this many reject votes to be flagged.
MIN_REJECT_VOTES = 2


@dataclass(frozen=True)
class LabelingFunction:
    """Votes to reject a text that meets the minimum length and whose signal is at least `above` or at most `below`."""

    signal: str
    above: float = math.inf
    below: float = -math.inf
    min_words: int = 0
    min_bytes: int = 0

    def objects(self, batch: TextBatch) -> np.ndarray:
        value = batch.signals[self.signal]
        is_long_enough = (batch.n_words >= max(self.min_words, 1)) & (
            batch.n_bytes >= self.min_bytes
        )
        return is_long_enough & ((value >= self.above) | (value <= self.below))


# These overlap on purpose: agreement between labeling functions is the only evidence of their accuracy.
LABELING_FUNCTIONS = (
    LabelingFunction("symbols", above=0.06, min_words=3),
    LabelingFunction("shouted_words", above=0.5, min_words=3),
    LabelingFunction("letterless_words", above=0.2, min_words=3),
    LabelingFunction("decorated_words", above=0.2, min_words=3),
    LabelingFunction("stop_words", below=0.05, min_words=20),
    LabelingFunction("top_word", above=0.3, min_words=20),
    LabelingFunction("stuttered_words", above=0.3, min_words=10),
    LabelingFunction("word_poverty", above=0.4, min_words=10),
    LabelingFunction("repeated_words", below=0.02, min_words=100),
    LabelingFunction("repeated_phrases", above=0.55, min_words=10),
    LabelingFunction("compressed_size", below=0.25, min_bytes=100),
    LabelingFunction("digits", above=0.4, min_bytes=100),
    LabelingFunction("overlong_words", above=0.5, min_bytes=100),
    LabelingFunction("top_letter", above=0.6, min_bytes=100),
    LabelingFunction("even_letters", above=0.88, min_bytes=200),
    LabelingFunction("free_letter_order", above=0.9, min_bytes=200),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good text, and each labeling function's accuracy on good texts and on junk."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_junk: np.ndarray

    @classmethod
    def fit(cls, reject_votes: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit by expectation-maximization, given the distinct vote patterns and the number of texts with each.

        Labeling functions are assumed to be conditionally independent, and all rates use Laplace (add-one) smoothing.
        Patterns with at least `MIN_REJECT_VOTES` reject votes are initialized as junk.
        """
        p_good = (reject_votes.sum(axis=1) < MIN_REJECT_VOTES).astype(float)
        for _ in range(MAX_STEPS):
            model = cls(
                float(_smoothed_rate(counts, p_good)),
                _smoothed_rate(counts * p_good, ~reject_votes),
                np.minimum(
                    _smoothed_rate(counts * (1 - p_good), reject_votes),
                    MAX_SINGLE_DEFECT_JUNK_RATE,
                ),
            )
            prev_p_good = p_good
            p_good = model.posterior(reject_votes)
            if np.allclose(prev_p_good, p_good, rtol=0, atol=CONVERGED):
                break
        return model

    def posterior(self, reject_votes: np.ndarray) -> np.ndarray:
        """Return the probability that a text is good for each row of `reject_votes`."""
        pass_log_ratio = np.log(self.accuracy_on_good / (1 - self.accuracy_on_junk))
        reject_log_ratio = np.log((1 - self.accuracy_on_good) / self.accuracy_on_junk)
        log_likelihood_ratio = np.where(
            reject_votes, reject_log_ratio, pass_log_ratio
        ).sum(axis=1)
        p_good = logistic(
            np.log(self.good_share / (1 - self.good_share)) + log_likelihood_ratio
        )
        return np.where(reject_votes.sum(axis=1) < MIN_REJECT_VOTES, 1.0, p_good)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _smoothed_rate(weights: np.ndarray, outcomes: np.ndarray) -> np.ndarray:
    return (weights @ outcomes + 1) / (weights.sum() + 2)
