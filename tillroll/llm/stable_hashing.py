"""Multi-probe LSH for Euclidean distance, using p-stable hash functions (Lv et al., 2007)."""

from __future__ import annotations

import heapq
from dataclasses import dataclass, replace
from functools import cache, cached_property

import numpy as np

from tillroll.llm.arrays import splitmix64_mix, concat_ranges, runs

_PROBE_COUNTS = (1, 2, 4, 8, 16, 24, 32, 48, 64, 96, 128, 192, 256)


@dataclass(frozen=True)
class HashFamily:
    """Maps a vector to `tables` keys, each combining `hashes` Gaussian projections quantised into slots of `width`."""

    dimension: int
    width: float = 1.0
    probes: int = 1
    tables: int = 16
    hashes: int = 10
    seed: int = 0

    @cached_property
    def _functions(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The projection directions, random offsets, and weights that combine a table's slots into one key."""
        rng = np.random.default_rng(self.seed)
        n_projections = self.tables * self.hashes
        weights = (
            splitmix64_mix(np.arange(n_projections))
            .view(np.int64)
            .reshape(self.tables, self.hashes)
        )
        return (
            rng.standard_normal((self.dimension, n_projections)),
            rng.random(n_projections),
            weights,
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table."""
        return self._keys(self._positions(vectors))

    def probe_keys(self, vector: np.ndarray) -> np.ndarray:
        """Return one row per table with the keys of the `probes` buckets to search, lowest cost first.

        The closer the query is to a slot boundary, the more likely a neighbour is to fall on the other side, so
        the cost of a perturbation is the sum of the squared distances to the boundaries it crosses.
        """
        positions = self._positions(vector[None])[0]
        fractions = positions - np.floor(positions)
        weights = self._functions[2]
        distances = np.hstack([fractions, 1 - fractions])
        key_deltas = np.hstack([-weights, weights])
        boundary_order = np.argsort(distances, axis=1)
        perturbations = _build_perturbation_sets(self.hashes, 2 * self.probes)
        costs = (
            np.take_along_axis(distances, boundary_order, axis=1) ** 2 @ perturbations
        )
        keys = (
            self._keys(positions)[:, None]
            + np.take_along_axis(key_deltas, boundary_order, axis=1) @ perturbations
        )
        return np.take_along_axis(
            keys, np.argsort(costs, axis=1, kind="stable")[:, : self.probes], axis=1
        )

    def tuned(
        self, sample: np.ndarray, k: int, target_recall: float, n_queries: int = 200
    ) -> HashFamily:
        """Choose the slot width and the smallest probe count that reach `target_recall` on a sample.

        Neighbours in the full dataset are at least as close as those in a sample, so they are easier to find.
        """
        sample = np.random.default_rng(self.seed).permutation(np.unique(sample, axis=0))
        k = min(k, len(sample) - 1)
        queries = sample[:n_queries]
        if k < 1:
            return self
        distances = np.stack([euclidean_distances(sample, query) for query in queries])
        ground_truth = np.argsort(distances, axis=1)[:, 1 : k + 1]
        width = (
            2.5
            * float(
                np.quantile(
                    np.take_along_axis(distances, ground_truth, axis=1)[:, -1], 0.9
                )
            )
            or 1.0
        )
        while True:
            family = replace(self, width=width, probes=_PROBE_COUNTS[-1])
            keys = family.keys(sample)
            hits = [
                keys[neighbours][:, :, None] == family.probe_keys(query)
                for query, neighbours in zip(queries, ground_truth)
            ]
            recall_by_probes = np.logical_or.accumulate(
                np.concatenate(hits).any(axis=1), axis=1
            ).mean(axis=0)
            for probes in _PROBE_COUNTS:
                if recall_by_probes[:probes][-1] >= target_recall:
                    return replace(family, probes=probes)
            width *= 1.25

    def _positions(self, vectors: np.ndarray) -> np.ndarray:
        directions, offsets, _ = self._functions
        positions = np.clip(
            vectors @ directions / self.width + offsets, -(2.0**62), 2.0**62
        )
        return positions.reshape(len(vectors), self.tables, self.hashes)

    def _keys(self, positions: np.ndarray) -> np.ndarray:
        return (np.floor(positions).astype(np.int64) * self._functions[2]).sum(
            axis=-1
        ) + np.arange(self.tables)


class LshIndex:
    """LSH tables for one block of vectors."""

    def __init__(self, keys: np.ndarray):
        order = np.argsort(keys, axis=None)
        self._starts, self._sizes = runs(keys.ravel()[order])
        self._keys = keys.ravel()[order[self._starts]]
        self._rows = order // keys.shape[1]
        self._count = len(keys)

    def candidates(self, probe_keys: np.ndarray) -> np.ndarray:
        """Return the distinct row indices in the probed buckets across all tables."""
        buckets = np.minimum(
            np.searchsorted(self._keys, probe_keys), len(self._keys) - 1
        )
        buckets = buckets[self._keys[buckets] == probe_keys]
        is_candidate = np.zeros(self._count, bool)
        is_candidate[
            self._rows[concat_ranges(self._starts[buckets], self._sizes[buckets])]
        ] = True
        return np.flatnonzero(is_candidate)


def euclidean_distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    differences = vectors - query
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))


@cache
def _build_perturbation_sets(hashes: int, count: int) -> np.ndarray:
    """Return an indicator column for each of the `count` perturbation sets with the lowest expected cost.

    Rows are slot boundaries, nearest first. The i-th nearest and i-th farthest boundaries belong to the same
    slot, so no set contains both.
    """
    n_boundaries = 2 * hashes
    expected_costs = ((np.arange(n_boundaries) + 1) / (n_boundaries + 1)) ** 2
    valid_sets = [()]
    heap = [(expected_costs[0], (0,))]
    while heap and len(valid_sets) < count:
        cost, perturbation = heapq.heappop(heap)
        if not any(
            n_boundaries - 1 - boundary in perturbation for boundary in perturbation
        ):
            valid_sets.append(perturbation)
        if (next_boundary := perturbation[-1] + 1) < n_boundaries:
            heapq.heappush(
                heap,
                (
                    cost
                    + expected_costs[next_boundary]
                    - expected_costs[next_boundary - 1],
                    (*perturbation[:-1], next_boundary),
                ),
            )
            heapq.heappush(
                heap,
                (cost + expected_costs[next_boundary], (*perturbation, next_boundary)),
            )
    return np.array(
        [
            [boundary in perturbation for perturbation in valid_sets]
            for boundary in range(n_boundaries)
        ],
        np.int64,
    )
