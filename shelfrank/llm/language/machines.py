"""Linear support vector machines (SVMs) and one-vs-one multiclass voting."""

from dataclasses import dataclass

import numpy as np

from shelfrank.llm.batches import Ragged

# Sigmoid slope mapping a margin to a confidence: 0.5 at the decision boundary, 0.98 at the target margin of 1.
_CONFIDENCE_SLOPE = 4.0

_MAX_EPOCHS = 100
_TOLERANCE = 0.01


def fit_linear_svm(
    indices: Ragged, values: Ragged, labels: np.ndarray, num_features: int, cost: float
) -> np.ndarray:
    """Fit a linear SVM on sparse examples labelled 1 or -1 and return its weights.

    Uses dual coordinate descent on the squared hinge loss (Hsieh et al., 2008). Class weights are balanced, so both
    classes contribute equally regardless of size.
    """
    class_sizes = np.where(labels > 0, np.sum(labels > 0), np.sum(labels < 0))
    ridge_terms = class_sizes / (cost * len(labels))
    hessian_diag = Ragged(values.values**2, values.offsets).sums() + ridge_terms
    weights = np.zeros(num_features)
    duals = np.zeros(len(labels))
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        prev_duals = duals.copy()
        for i in rng.permutation(len(labels)):
            feature_indices = indices[i]
            signed_values = labels[i] * values[i]
            gradient = (
                weights[feature_indices] @ signed_values - 1 + ridge_terms[i] * duals[i]
            )
            if step := max(-duals[i], -gradient / hessian_diag[i]):
                duals[i] += step
                weights[feature_indices] += step * signed_values
        if np.abs(duals - prev_duals).max() < _TOLERANCE:
            break
    return weights.astype(np.float32)


@dataclass(frozen=True)
class OneVersusOne:
    """One-vs-one classifier with a row of ``weights`` per pair of ``classes``, in ``itertools.combinations`` order."""

    classes: tuple[str, ...]
    weights: np.ndarray

    def vote(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most votes and its lowest pairwise confidence, which also breaks ties."""
        num_classes = len(self.classes)
        first, second = np.triu_indices(num_classes, 1)
        margins = np.full((len(profiles), num_classes, num_classes), np.inf)
        margins[:, first, second] = np.einsum("tf,mf->tm", profiles, self.weights)
        margins[:, second, first] = -margins[:, first, second]
        confidence = (1 + np.tanh(_CONFIDENCE_SLOPE / 2 * margins.min(axis=2))) / 2
        best_indices = np.argmax((margins > 0).sum(axis=2) + confidence, axis=1)
        return (
            np.array(self.classes, object)[best_indices],
            confidence[np.arange(len(profiles)), best_indices],
        )
