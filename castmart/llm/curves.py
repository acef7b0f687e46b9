"""Shifted Hilbert curves over projected vectors, and key ranges for searching along them."""

from __future__ import annotations

import numpy as np

from castmart.llm.arrays import mix64

_AXES, _BITS = 12, 5
# Distance a probe is placed beyond a splitting plane, in standard deviations.
_BOUNDARY_OFFSET = 0.1


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of grid coordinates (up to 8 bits per coordinate).

    See Skilling, "Programming the Hilbert curve", 2004.
    """
    axes = cells.T.astype(np.uint8, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_bit_set)
            axes[0] ^= swap_mask | low_mask * is_bit_set
            axis ^= swap_mask
    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


class HilbertCurves:
    """A set of Hilbert curves fitted to a sample of vectors.

    ``marks`` holds the sample's sorted keys on each curve, which act as quantile boundaries. A
    *position* is a rank among those keys, so equal-width position ranges hold roughly equal row
    counts. The first axis of every result indexes the curve.
    """

    def __init__(self, sample: np.ndarray, n_curves: int, seed: int):
        rng = np.random.default_rng(seed)
        n_dims = sample.shape[1]
        self.centre = l2_normalise(sample).mean(axis=0)
        centred = l2_normalise(sample) - self.centre
        n_axes = min(_AXES, n_dims)
        # Curves get mutually orthogonal axes as far as the dimensionality allows. Multiplying
        # random axes by the covariance biases them towards high-variance directions.
        curves_per_basis = min(n_curves, n_dims // n_axes)
        shape = -(-n_curves // curves_per_basis), n_dims, curves_per_basis * n_axes
        bases = np.linalg.qr(centred.T @ centred @ rng.normal(size=shape)).Q
        self.axes = np.array(
            [
                basis[:, n::curves_per_basis]
                for basis in bases
                for n in range(curves_per_basis)
            ]
        )
        self.axes = self.axes[:n_curves]
        self.spread = np.maximum(
            (centred @ self.axes).std(axis=1, keepdims=True), 1e-12
        )
        self.shifts = rng.uniform(-0.25, 0.25, self.spread.shape)
        self.marks = np.sort(self._keys(self._points(sample)))

    def places(self, ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Return each row's position, salting hot keys by id across their position range."""
        first, last = self._spans(self._keys(self._points(vectors)))
        return first + (mix64(ids) >> 1).view(np.int64) % (last - first + 1)

    def probes(self, vectors: np.ndarray, n_probes: int) -> list[np.ndarray]:
        """Return the first and last key position for each vector and its perturbed copies.

        A curve preserves locality except across its top-level splitting planes, so the copies are
        shifted just across the planes closest to the vector.
        """
        points = self._points(vectors)
        axis = np.arange(points.shape[2])
        flip_masks = np.arange(2 ** len(axis))[:, None] >> axis & 1
        probe_masks = (
            flip_masks[np.argsort(flip_masks @ (axis + 1), kind="stable")[:n_probes]]
            > 0
        )
        distance_ranks = np.argsort(np.argsort(np.abs(points)))
        is_flipped = np.moveaxis(probe_masks[:, distance_ranks], 0, 2)
        points = points[:, :, None]
        return self._spans(
            self._keys(
                np.where(is_flipped, -_BOUNDARY_OFFSET * np.sign(points), points)
            )
        )

    def windows(
        self, vectors: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the position range of all keys within each probe's radius (in sample keys)."""
        first, last = self.probes(vectors, len(radii))
        radii = radii[: first.shape[2]]
        curve_idx = np.arange(len(self.marks))[:, None, None]
        bounds = np.clip([first - radii, last + radii], 0, self.marks.shape[1] - 1)
        min_keys, max_keys = self.marks[curve_idx, bounds]
        return self._spans(min_keys)[0], self._spans(max_keys)[1]

    def _points(self, vectors: np.ndarray) -> np.ndarray:
        return (
            l2_normalise(vectors) - self.centre
        ) @ self.axes / self.spread + self.shifts

    def _keys(self, points: np.ndarray) -> np.ndarray:
        cells = np.minimum(
            (1 + np.tanh(0.85 * points)) * 2 ** (_BITS - 1), 2**_BITS - 1
        )
        return hilbert_keys(cells.reshape(-1, cells.shape[-1]), _BITS).reshape(
            cells.shape[:-1]
        )

    def _spans(self, keys: np.ndarray) -> list[np.ndarray]:
        return [
            np.array(
                [
                    np.searchsorted(sample_keys, curve_keys, side)
                    for sample_keys, curve_keys in zip(self.marks, keys)
                ]
            )
            for side in ("left", "right")
        ]
