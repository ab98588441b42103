"""Gibbs sampling steps for the Chinese restaurant representation of a Pitman-Yor process.

Predictions depend on the seating arrangement only through each dish's table count, so only those
counts are sampled. Given an auxiliary variable ``z ~ Gamma(strength / discount + total tables)``,
the dishes are independent, and ``c`` customers of a dish with parent probability ``p`` occupy ``t``
tables with probability proportional to ``S(c, t) * (discount * z * p) ** t``, where ``S`` is the
generalised Stirling number. Each sweep samples ``z`` and then resamples all table counts at once.
"""

from dataclasses import dataclass
from enum import IntEnum, auto
from typing import NamedTuple

import numpy as np

from weekone.llm.common.arrays import GOLDEN_RATIO_64, mix64
from weekone.llm.pitman_yor.stirling import log_stirling


class RandomStream(IntEnum):
    """Independent random streams, one for each quantity sampled in a sweep."""

    PARENT = auto()
    AUXILIARY = auto()
    TABLES = auto()
    PARENT_AUXILIARY = auto()
    PARENT_TABLES = auto()


class KeyedRandom:
    """Random number generator seeded per key, so results do not depend on partitioning."""

    def __init__(self, keys: np.ndarray, seed: int):
        self._states = mix64(keys + np.uint64(seed))

    def uniform(self) -> np.ndarray:
        self._states += GOLDEN_RATIO_64
        return ((mix64(self._states) >> np.uint64(12)) + 0.5) / 2**52

    def normal(self) -> np.ndarray:
        return np.sqrt(-2 * np.log(self.uniform())) * np.cos(2 * np.pi * self.uniform())

    def gamma(self, shapes: np.ndarray) -> np.ndarray:
        """Sample gamma variates by Marsaglia-Tsang rejection at ``shapes + 1``, then scale down."""
        samples = self.uniform() ** (1 / shapes)
        pending = np.arange(len(shapes))
        attempt = 0
        while len(pending):
            attempt += 1
            rng = KeyedRandom(self._states[pending], attempt)
            scale = shapes[pending] + 2 / 3
            normal = rng.normal()
            root = np.maximum(1 + normal / np.sqrt(9 * scale), 1e-30)
            cube = root * root * root
            accepted = np.log(rng.uniform()) < normal**2 / 2 + scale * (
                1 - cube + np.log(cube)
            )
            samples[pending[accepted]] *= (scale * cube)[accepted]
            pending = pending[~accepted]
        return samples


@dataclass(frozen=True)
class Process:
    """A Pitman-Yor process. In its methods, a *rate* is ``discount * z * p``."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "the discount must lie between 0 and 1, and the strength above 0"
            )

    def first_tables(self, customers: np.ndarray) -> np.ndarray:
        """Return the chain's initial table counts, a power law in the customer counts."""
        return np.rint(customers**self.discount).astype(np.int64)

    def draw_tables(
        self, customers: np.ndarray, rates: np.ndarray, keys: np.ndarray, seed: int
    ) -> np.ndarray:
        """Sample each dish's table count exactly, for any number of customers.

        Uses rejection sampling. The distribution is log-concave, so the line through any two
        adjacent log probabilities bounds them all from above. Two such lines, one on each side of
        the mode, form the envelope from which candidates are proposed.
        """
        tables = np.minimum(customers, 1)
        active = np.flatnonzero(customers > 1)
        customers, log_rates = customers[active], np.log(rates[active])

        def log_weight(indices: np.ndarray, counts: np.ndarray) -> np.ndarray:
            return (
                log_stirling(self.discount, customers[indices], counts)
                + counts * log_rates[indices]
            )

        # These arrays have one row for the left envelope line and one for the right. With three or
        # fewer customers, the lines are fixed.
        anchors = np.array([np.ones_like(customers), customers - 1])
        is_large = customers > 3
        anchors[:, is_large] = self._around_peak(
            customers[is_large], rates[active[is_large]]
        )
        pending = np.arange(len(active))
        heights, next_heights = (
            np.array([log_weight(pending, anchor + n) for anchor in anchors])
            for n in (0, 1)
        )
        slopes = next_heights - heights
        anchor_gap = anchors[1] - anchors[0]
        height_gap = heights[1] - heights[0] - slopes[1] * anchor_gap
        intersection = np.clip(
            height_gap / np.maximum(slopes[0] - slopes[1], 1e-12), 0, anchor_gap
        )
        left_end = anchors[0] + intersection.astype(np.int64)
        ends = np.array([left_end, customers])
        lengths = np.diff(ends, axis=0, prepend=0)
        peaks = ends - (slopes <= 0) * (lengths - 1)
        decays = np.maximum(np.abs(slopes), 1e-12)
        spans = np.expm1(-decays * lengths)
        log_masses = (
            heights + slopes * (peaks - anchors) + np.log(spans / np.expm1(-decays))
        )
        right_prob = 0.5 + 0.5 * np.tanh((log_masses[1] - log_masses[0]) / 2)

        stream_keys = mix64(keys[active] + np.uint64(seed))
        attempt = 0
        while len(pending):
            rng = KeyedRandom(stream_keys[pending], attempt := attempt + 1)
            segment = (rng.uniform() < right_prob[pending]).astype(np.intp), pending
            steps = -np.log1p(rng.uniform() * spans[segment]) / decays[segment]
            steps = np.minimum(steps.astype(np.int64), lengths[segment] - 1)
            tables[active[pending]] = proposals = peaks[segment] + np.where(
                slopes[segment] > 0, -steps, steps
            )
            envelope = heights[segment] + slopes[segment] * (
                proposals - anchors[segment]
            )
            pending = pending[
                np.log(rng.uniform()) > log_weight(pending, proposals) - envelope
            ]
        return tables

    def _around_peak(self, customers: np.ndarray, rates: np.ndarray) -> np.ndarray:
        """Estimate the table counts one standard deviation below and above the mean.

        A poor estimate only slows sampling down.
        """
        discount = self.discount
        target = np.log(customers / rates)
        # The saddle point x solves customers = rate * x * (1 - x) ** (discount - 1).
        logit = np.maximum(target, target / (1 - discount))
        for _ in range(7):
            log_x = np.minimum(logit, 0) - np.log1p(np.exp(-np.abs(logit)))
            x, log_complement = np.exp(log_x), log_x - logit
            logit -= (log_x + (discount - 1) * log_complement - target) / (
                1 - discount * x
            )
        new_tables = -np.expm1(discount * log_complement) * rates / discount
        variance = new_tables - customers * np.exp(log_complement) / (1 - discount * x)
        stddev = np.sqrt(np.maximum(variance, 0))
        left = np.clip(
            np.floor(new_tables + x - stddev - 0.5), 1, np.maximum(customers - 2, 1)
        )
        right = np.clip(np.ceil(new_tables + x + stddev - 0.5), left + 1, customers - 1)
        return np.array([left, right], np.int64)


class ParentCounts(NamedTuple):
    """Total word, customer and table counts of the parent restaurant after a sweep."""

    words: int
    customers: int
    tables: int


@dataclass(frozen=True)
class Model:
    """A hierarchical Pitman-Yor bigram model.

    Each context (previous word) has a restaurant, and all share one parent with a uniform base
    distribution. A sweep resamples all context restaurants and then the parent. After ``burn_in``
    sweeps, predictions are averaged over the next ``samples`` sweeps.
    """

    contexts: Process = Process(discount=0.85, strength=10.0)
    parent: Process = Process(discount=0.7, strength=10.0)
    burn_in: int = 2
    samples: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if self.samples < 1 or min(self.burn_in, self.seed) < 0:
            raise ValueError(
                "there must be a sample, and neither burn-in nor seed can be negative"
            )

    @property
    def sweeps(self) -> int:
        return self.burn_in + self.samples

    def seed_of(self, sweep: int, stream: RandomStream) -> int:
        return (self.seed * (self.sweeps + 1) + sweep) * len(RandomStream) + stream

    def seat_parent(
        self,
        prev_counts: ParentCounts | None,
        customers: np.ndarray,
        keys: np.ndarray,
        sweep: int,
    ) -> np.ndarray:
        """Sample parent table counts for the given words. The chain starts at one table each."""
        process, auxiliary_per_word = self.parent, 1.0
        if prev_counts:
            shape = np.array([process.strength / process.discount + prev_counts.tables])
            rng = KeyedRandom(
                np.zeros(1, np.uint64),
                self.seed_of(sweep, RandomStream.PARENT_AUXILIARY),
            )
            auxiliary_per_word = rng.gamma(shape)[0] / (prev_counts.words + 1)
        rates = np.full(len(keys), process.discount * auxiliary_per_word)
        return process.draw_tables(
            customers, rates, keys, self.seed_of(sweep, RandomStream.PARENT_TABLES)
        )

    def parent_weights(
        self, totals: ParentCounts, customers: np.ndarray, tables: np.ndarray
    ) -> np.ndarray:
        """Return each word's unnormalised predictive weight.

        The weights of all words, plus one unknown word, sum to strength + total customers.
        """
        process = self.parent
        new_table_weight = (process.strength + process.discount * totals.tables) / (
            totals.words + 1
        )
        return customers - process.discount * tables + new_table_weight
