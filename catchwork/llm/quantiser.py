"""Inverted file index with product quantisation (IVF-PQ; Jégou, Douze and Schmid, 2011) for unit vector range search.

The coarse quantiser is a residual quantiser: each level quantises the residuals of the previous levels. An inverted
list is identified by one centroid per level, so the number of lists can scale with the corpus while the model stays
small. The final residual is encoded as one byte per subspace.

A *dense cluster* (see `Quantiser.crowds`) is a ball so small that all its vectors are neighbours, and so populated
that more levels would not split it up. Each dense cluster gets its own inverted list, with a negative ID.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from catchwork.llm.vectors import l2_normalize_rows

CENTROIDS_PER_LEVEL = 32
# With fewer training vectors per centroid, list boundaries would separate near-duplicates within the sample.
VECTORS_PER_CENTROID = 64
SUBSPACES = 8
CODES = 256
CLUSTERING_STEPS = 8
TRIAL_PAIRS = 8_192

# Slack applied to bounds so that floating-point rounding does not affect results.
_TOLERANCE = 1e-5


def _chord_length(angle: float) -> float:
    return 2 * np.sin(angle / 2)


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (points * points).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids * centroids).sum(axis=1)
    )


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids.T - (centroids * centroids).sum(axis=1) / 2).argmax(
        axis=1
    )


def _init_centroids(
    points: np.ndarray, num_centroids: int, radius: float
) -> np.ndarray:
    """Pick the first points more than `radius` apart, padding with centroids too distant to be assigned any point.

    A second centroid among near-duplicates would form a singleton list that its neighbours do not probe.
    """
    centroids = np.full((num_centroids, points.shape[1]), 100.0)
    for i in range(num_centroids):
        if len(points):
            centroids[i] = points[0]
            points = points[np.linalg.norm(points - points[0], axis=1) > radius]
    return centroids


def _k_means(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm from the given initial centroids."""
    for _ in range(CLUSTERING_STEPS):
        assignments = _nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids


def _centroid_margins(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return a lower bound on how far each point must move for each centroid to become its nearest."""
    nearest = _nearest_centroids(points, centroids)
    distances = _squared_distances(points, centroids)
    centroid_distances = np.sqrt(_squared_distances(centroids, centroids).clip(1e-12))
    return (distances - distances[np.arange(len(points)), nearest, None]) / (
        2 * centroid_distances[nearest]
    )


@dataclass(frozen=True)
class Quantiser:
    """IVF-PQ model: coarse centroids (`levels`), dense cluster centres (`crowds`) and per-subspace `codebooks`.

    Two vectors are neighbours if the angle between them is at most `angle`. A vector probes every list whose squared
    margins, summed over the levels, are at most the probe threshold `reach`.
    """

    angle: float
    levels: np.ndarray
    crowds: np.ndarray
    codebooks: tuple[np.ndarray, ...]
    reach: float

    @property
    def dimensions(self) -> int:
        """The dimensionality of the input vectors."""
        return self.levels.shape[2]

    def _lists_within(
        self, points: np.ndarray, depth: int, max_cost: float | None
    ) -> tuple[np.ndarray, ...]:
        """Return point indices, list IDs and residuals for the lists within `max_cost`, ordered by point.

        If `max_cost` is None, return only each point's assigned list.
        """
        point_idx = np.arange(len(points))
        list_ids = np.zeros(len(points), np.int64)
        path_costs = np.zeros(len(points))
        for centroids in self.levels[:depth]:
            if max_cost is None:
                path_idx = np.arange(len(points))
                centroid_ids = _nearest_centroids(points, centroids)
            else:
                costs = path_costs[:, None] + _centroid_margins(points, centroids) ** 2
                path_idx, centroid_ids = np.nonzero(costs <= max_cost + _TOLERANCE**2)
                path_costs = costs[path_idx, centroid_ids]
            point_idx = point_idx[path_idx]
            points = points[path_idx] - centroids[centroid_ids]
            list_ids = list_ids[path_idx] * (len(centroids) + 1) + centroid_ids + 1
        return point_idx, list_ids, points

    def _angles_to_crowds(self, points: np.ndarray) -> np.ndarray:
        return np.arccos((points @ self.crowds.T).clip(-1, 1))

    def centre(self, list_id: int) -> np.ndarray:
        """Return the centroid that a list's residuals are relative to."""
        if list_id < 0:
            return self.crowds[~list_id]
        centroid_ids = []
        while list_id:
            list_id, digit = divmod(list_id, self.levels.shape[1] + 1)
            centroid_ids.insert(0, digit - 1)
        return self.levels[np.arange(len(centroid_ids)), centroid_ids].sum(axis=0)

    def file(
        self, points: np.ndarray, depth: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each point's list ID at `depth`, the PQ code of its residual, and its reconstruction error."""
        _, list_ids, residuals = self._lists_within(points, depth, None)
        for cluster_id, is_member in enumerate(
            self._angles_to_crowds(points).T <= self.angle / 2 - _TOLERANCE
        ):
            list_ids[is_member], residuals[is_member] = (
                ~cluster_id,
                points[is_member] - self.crowds[cluster_id],
            )
        subvectors = np.array_split(residuals, len(self.codebooks), axis=1)
        codes = [
            _nearest_centroids(subvector, codebook)
            for subvector, codebook in zip(subvectors, self.codebooks)
        ]
        decoded = np.hstack(
            [codebook[code] for code, codebook in zip(codes, self.codebooks)]
        )
        return (
            list_ids,
            np.stack(codes, axis=1).astype(np.uint8),
            np.linalg.norm(residuals - decoded, axis=1),
        )

    def probes(
        self, points: np.ndarray, assigned_lists: np.ndarray, depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return point indices and the list IDs to probe, ordered by point, given the points' `assigned_lists`.

        Any point that could be a neighbour of a dense cluster's member probes that cluster, so the members only need
        to probe other dense clusters.
        """
        point_idx, list_ids, _ = self._lists_within(points, depth, self.reach)
        nearby_idx, cluster_ids = np.nonzero(
            self._angles_to_crowds(points) <= 3 * self.angle / 2 + _TOLERANCE
        )
        is_needed = np.concatenate(
            [assigned_lists[point_idx] >= 0, assigned_lists[nearby_idx] != ~cluster_ids]
        )
        point_idx = np.concatenate([point_idx, nearby_idx])[is_needed]
        list_ids = np.concatenate([list_ids, ~cluster_ids])[is_needed]
        order = np.argsort(point_idx, kind="stable")
        return point_idx[order], list_ids[order]

    def may_be_near(
        self, list_id: int, codes: np.ndarray, errors: np.ndarray, queries: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the (list entry, query) pairs that are candidate neighbours by asymmetric distance.

        The bound includes each entry's reconstruction error, so the triangle inequality rules out false negatives.
        """
        subvectors = np.array_split(
            queries - self.centre(list_id), len(self.codebooks), axis=1
        )
        distances = np.zeros((len(codes), len(queries)), np.float32)
        for subvector, codebook, code in zip(subvectors, self.codebooks, codes.T):
            distances += _squared_distances(codebook, subvector).astype(np.float32)[
                code
            ]
        return (
            distances
            <= ((_chord_length(self.angle) + errors) ** 2 + _TOLERANCE)[:, None]
        )

    def _reach_needed(self, queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        costs = np.zeros(len(queries))
        for centroids in self.levels:
            centroid_ids = _nearest_centroids(targets, centroids)
            costs += (
                _centroid_margins(queries, centroids)[
                    np.arange(len(centroid_ids)), centroid_ids
                ]
                ** 2
            )
            queries = queries - centroids[centroid_ids]
            targets = targets - centroids[centroid_ids]
        return costs

    def with_recall(self, sample: np.ndarray, recall: float) -> Quantiser:
        """Return a copy with `reach` calibrated to the target recall for pairs exactly `angle` apart.

        Closer pairs are easier to find. Recall is estimated by rotating sample vectors by `angle` along directions in
        which the sample varies. A recall of 1 uses the worst-case bound over all neighbouring pairs.
        """
        if recall >= 1:
            return replace(
                self, reach=len(self.levels) * _chord_length(self.angle) ** 2
            )
        rng = np.random.default_rng(0)
        anchors, sample_a, sample_b = sample[
            rng.integers(len(sample), size=(3, TRIAL_PAIRS))
        ]
        directions = sample_a - sample_b + 1e-9 * rng.standard_normal(anchors.shape)
        tangents = l2_normalize_rows(
            directions - anchors * (directions * anchors).sum(axis=1, keepdims=True)
        )
        rotated = np.cos(self.angle) * anchors + np.sin(self.angle) * tangents
        costs = np.minimum(
            self._reach_needed(anchors, rotated), self._reach_needed(rotated, anchors)
        )
        return replace(self, reach=float(np.quantile(costs, recall)))


def _find_dense_clusters(
    sample: np.ndarray, angle: float, min_size: float
) -> np.ndarray:
    """Return the centres of clusters with at least `min_size` vectors within `angle` of one member, largest last."""
    is_neighbour = np.vstack(
        [chunk @ sample.T >= np.cos(angle) for chunk in np.array_split(sample, 32)]
    )
    neighbour_counts = is_neighbour.sum(axis=1)
    is_unassigned = np.ones(len(sample), bool)
    centres = []
    while neighbour_counts.max() >= min_size:
        members = is_neighbour[neighbour_counts.argmax()] & is_unassigned
        centres.insert(0, sample[members].mean(axis=0))
        neighbour_counts = neighbour_counts - is_neighbour[members].sum(axis=0)
        is_unassigned = is_unassigned & ~members
        neighbour_counts[~is_unassigned] = 0
    return l2_normalize_rows(np.reshape(centres, (-1, sample.shape[1])))


def train_quantiser(
    sample: np.ndarray, min_cosine: float, depth: int, recall: float, least_crowd: float
) -> Quantiser:
    """Fit `depth` coarse levels and the PQ codebooks to a shuffled sample of unit vectors.

    `least_crowd` is the minimum number of sample vectors in a dense cluster.
    """
    angle = float(np.arccos(min_cosine))
    residuals = sample
    levels = []
    num_centroids = int(
        np.clip(len(sample) // VECTORS_PER_CENTROID, 1, CENTROIDS_PER_LEVEL)
    )
    for level in range(depth):
        seeds = _init_centroids(
            np.roll(residuals, -level * num_centroids, axis=0),
            num_centroids,
            _chord_length(angle),
        )
        levels.append(_k_means(residuals, seeds))
        residuals = residuals - levels[-1][_nearest_centroids(residuals, levels[-1])]
    subvectors = np.array_split(residuals, min(SUBSPACES, sample.shape[1]), axis=1)
    codebooks = tuple(
        _k_means(np.ascontiguousarray(subvector), subvector[:CODES])
        for subvector in subvectors
    )
    uncalibrated = Quantiser(
        angle,
        np.array(levels),
        _find_dense_clusters(sample, angle, least_crowd),
        codebooks,
        0.0,
    )
    return uncalibrated.with_recall(sample, recall)
