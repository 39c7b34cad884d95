"""Gradient-boosted decision trees for binary classification, implemented in NumPy.

The trees are oblivious: all nodes at a level share one split, so the split outcomes form the bits
of the leaf index and prediction is branchless. Feature arrays have shape (n_features, n_samples).
"""

import math
from dataclasses import dataclass

import numpy as np

_BINS = 16


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of trees, each stored as ``(feature, threshold)`` splits and leaf values."""

    trees: list[tuple[list[tuple[int, float]], np.ndarray]]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        trees: int = 200,
        depth: int = 6,
        learning_rate: float = 0.2,
        l2_reg: float = 2.0,
        rows_per_tree: int = 6000,
        feature_share: float = 1.0,
        seed: int = 0,
    ) -> "BoostedTrees":
        """Fit the ensemble by minimising logistic loss with Newton steps.

        Each tree selects its splits on about ``rows_per_tree`` rows, sampled by gradient magnitude
        and weighted by inverse probability, then computes its leaf values from all rows. Sampling
        a ``feature_share`` fraction of the features per tree prevents over-reliance on a few.
        """
        rng = np.random.default_rng(seed)
        edges = [_bin_edges(row) for row in features]
        bins = np.array(
            [edge.searchsorted(row) for edge, row in zip(edges, features)], np.uint8
        )
        scores, ensemble = np.zeros(len(labels)), []
        for _ in range(trees):
            probs = 1 / (1 + np.exp(-scores))
            grad_hess = np.stack([probs - labels, probs * (1 - probs)])
            errors = np.abs(grad_hess[0]) + 1e-12
            sample_probs = np.minimum(errors * rows_per_tree / errors.sum(), 1)
            row_ids = np.flatnonzero(rng.random(len(sample_probs)) < sample_probs)
            feature_ids = rng.permutation(len(bins))[
                : math.ceil(feature_share * len(bins))
            ].tolist()
            weighted = grad_hess[:, row_ids] / sample_probs[row_ids]
            bin_splits = _find_best_splits(
                bins[feature_ids][:, row_ids], weighted, depth, l2_reg
            )
            splits = [
                (feature_ids[i], float(edges[feature_ids[i]][edge]))
                for i, edge in bin_splits
            ]
            leaf = _leaf_indices(features, splits)
            gradient, hessian = (
                np.bincount(leaf, deriv, 1 << depth) for deriv in grad_hess
            )
            leaf_values = (-learning_rate * gradient / (hessian + l2_reg)).astype(
                np.float32
            )
            scores += leaf_values[leaf]
            ensemble.append((splits, leaf_values))
        return cls(ensemble)

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class log-odds for each sample (column of ``features``)."""
        scores = np.zeros(features.shape[1], np.float32)
        for splits, leaf_values in self.trees:
            scores += leaf_values.take(_leaf_indices(features, splits))
        return scores


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return quantiles of the distinct values, so a rare flag value still gets its own bin."""
    return np.quantile(
        np.unique(values), np.arange(_BINS - 1) / (_BINS - 1), method="lower"
    )


def _leaf_indices(features: np.ndarray, splits: list[tuple[int, float]]) -> np.ndarray:
    leaf = np.zeros(features.shape[1], np.uint16)
    for feature, threshold in splits:
        leaf += leaf + (features[feature] > threshold)
    return leaf


def _find_best_splits(
    bins: np.ndarray, grad_hess: np.ndarray, depth: int, l2_reg: float
) -> list[tuple[int, int]]:
    """Greedily select each level's feature and bin edge to maximise gain across all leaves."""
    leaf = np.zeros(bins.shape[1], np.intp)
    splits = []
    for level in range(depth):
        leaf_bins = bins + leaf * _BINS
        histograms = [
            [np.bincount(row, deriv, _BINS << level) for row in leaf_bins]
            for deriv in grad_hess
        ]
        cumulative = np.reshape(histograms, (2, len(bins), -1, _BINS)).cumsum(axis=-1)
        left, right = cumulative[..., :-1], cumulative[..., -1:] - cumulative[..., :-1]
        gains = sum(side[0] ** 2 / (side[1] + l2_reg) for side in (left, right)).sum(
            axis=1
        )
        feature, edge = map(int, np.unravel_index(gains.argmax(), gains.shape))
        splits.append((feature, edge))
        leaf = 2 * leaf + (bins[feature] > edge)
    return splits
