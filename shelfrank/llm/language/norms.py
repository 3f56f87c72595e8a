"""Open-set rejection of languages not seen in training, which one-vs-one voting cannot detect.

A text's score is the mean log-likelihood ratio of its n-grams under a language versus a uniform baseline. The score
does not grow with text length and needs no second language for comparison.
"""

from dataclasses import dataclass

import numpy as np

from shelfrank.llm.batches import Ragged
from shelfrank.llm.language.features import NUM_FEATURES

# Probability mass spread uniformly over all n-grams, which bounds the penalty for an unseen one.
_SMOOTHING = 0.01
# Selects a low in-language score that is still above the scores of a few mislabelled examples.
_LOW_QUANTILE = 0.05


def _log_odds(frequencies: np.ndarray) -> np.ndarray:
    return np.log((1 - _SMOOTHING) * NUM_FEATURES * frequencies + _SMOOTHING)


def fit_language_profile(indices: Ragged, values: Ragged) -> tuple[np.ndarray, float]:
    """Fit n-gram weights and an acceptance threshold from the sparse profiles of one language.

    Examples are scored by leave-one-out cross-validation. The threshold is halfway between a low quantile of these
    scores and the uniform baseline, to allow for texts that mix two trained languages.
    """
    frequencies = values.values.astype(np.float64) ** 2
    num_examples = len(indices)
    totals = np.bincount(indices.values, frequencies, NUM_FEATURES)
    leave_one_out_weights = _log_odds(
        (totals[indices.values] - frequencies) / max(num_examples - 1, 1)
    )
    scores = Ragged(frequencies * leave_one_out_weights, values.offsets).sums()
    return _log_odds(totals / num_examples).astype(np.float32), max(
        np.quantile(scores, _LOW_QUANTILE) / 2, 0.0
    )


@dataclass(frozen=True)
class LanguageProfiles:
    """One row of n-gram ``weights`` and one acceptance threshold (``least_fits``) per language."""

    weights: np.ndarray
    least_fits: np.ndarray

    def accept(self, profiles: np.ndarray) -> np.ndarray:
        """Return whether each text meets the threshold of at least one language."""
        return (
            np.einsum("tf,lf->tl", profiles**2, self.weights) >= self.least_fits
        ).any(axis=1)
