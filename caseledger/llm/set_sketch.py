"""SetSketch (Ertl, 2021): compact, mergeable sketches for estimating set similarity."""

from dataclasses import dataclass

import numpy as np

from caseledger.llm.batches import parent_indices
from caseledger.llm.words import GOLDEN_GAMMA, mix64

_POINTS_PER_PASS = 1 << 14
_BISECTIONS = 12
_TINY = 1e-12


@dataclass(frozen=True)
class SetSketch:
    """Builds and compares sketches of ``size`` one-byte registers.

    Each element draws one exponential sample per register at the given ``rate``. The register
    stores the minimum sample, quantized to a power of ``1 / base``. The defaults support sets of
    up to a few million elements.
    """

    size: int
    base: float = 1.08
    rate: float = 10.0

    def registers(self, elements: np.ndarray, set_sizes: np.ndarray) -> np.ndarray:
        """Compute one sketch per set from concatenated 64-bit hashes. Empty sets give all zeros.

        Each element generates samples in ascending order and assigns them to random registers,
        stopping once they cannot lower any minimum of its set. This keeps the number of draws
        small regardless of the register count.
        """
        minima = np.full((len(set_sizes), self.size), np.inf)
        set_idx = parent_indices(set_sizes)
        rng_state = elements
        last_time = np.zeros(len(elements))
        while len(rng_state):
            n_draws = min(_POINTS_PER_PASS // len(rng_state) + 1, self.size)
            states = (
                rng_state
                + GOLDEN_GAMMA * np.arange(1, n_draws + 1, dtype=np.uint64)[:, None]
            )
            bits = mix64(states)
            times = -np.log(((bits >> np.uint64(24)).view(np.int64) + 0.5) / 2.0**40)
            times[0] += last_time
            if n_draws > 1:
                np.cumsum(times, axis=0, out=times)
            register_idx = (bits.view(np.int64) & 0xFFFFFF) * self.size >> 24
            np.minimum.at(
                minima.ravel(),
                (set_idx * self.size + register_idx).ravel(),
                times.ravel(),
            )
            active = np.flatnonzero(times[-1] < minima.max(axis=1)[set_idx])
            set_idx = set_idx[active]
            rng_state = states[-1][active]
            last_time = times[-1][active]
        levels = np.floor(
            1 - np.log(minima / (self.size * self.rate)) / np.log(self.base)
        )
        return levels.clip(0, 255).astype(np.uint8)

    @staticmethod
    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the sketch of the union of two sets."""
        return np.maximum(left, right)

    def compare(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ) -> "JointLikelihood":
        """Return the Jaccard similarity likelihood for sketch pairs with known set sizes."""
        n_greater = np.count_nonzero(left > right, axis=1)
        n_less = np.count_nonzero(left < right, axis=1)
        outcomes = np.stack([n_greater, n_less, self.size - n_greater - n_less])
        shares = np.stack([left_sizes, right_sizes]) / (left_sizes + right_sizes)
        return JointLikelihood(self.base, outcomes, shares)


@dataclass(frozen=True)
class JointLikelihood:
    """The Jaccard similarity likelihood for a batch of sketch pairs.

    ``outcomes`` counts the registers that compare greater, less and equal. ``shares`` holds each
    set's size as a fraction of the pair's total.
    """

    base: float
    outcomes: np.ndarray
    shares: np.ndarray

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of ``similarity``, up to an additive constant."""
        exclusive_fraction = self.shares - self.shares[::-1] * similarity
        p_greater = -np.log1p(
            -exclusive_fraction * (self.base - 1) / self.base
        ) / np.log(self.base)
        probabilities = np.vstack([p_greater, 1 - p_greater.sum(axis=0)])
        return (self.outcomes * np.log(np.maximum(probabilities, _TINY))).sum(axis=0)

    def estimate(self) -> np.ndarray:
        """Return the maximum likelihood estimate of the similarity.

        The log-likelihood is concave, so bisection on its slope finds the maximum.
        """
        high = self.shares.min(axis=0) / self.shares.max(axis=0)
        low = np.zeros_like(high)
        for _ in range(_BISECTIONS):
            mid = (low + high) / 2
            is_increasing = self.log_likelihood(mid + 1e-7) > self.log_likelihood(mid)
            low = np.where(is_increasing, mid, low)
            high = np.where(is_increasing, high, mid)
        return (low + high) / 2

    def may_reach(self, threshold: float, z_score: float = 5.0) -> np.ndarray:
        """Flag pairs where a likelihood-ratio test cannot reject similarity >= ``threshold``."""
        estimate = self.estimate()
        test_statistic = 2 * (
            self.log_likelihood(estimate) - self.log_likelihood(threshold)
        )
        return (estimate >= threshold) | (test_statistic <= z_score**2)
