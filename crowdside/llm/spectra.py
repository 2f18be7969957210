"""Incremental eigendecomposition of a scatter matrix using rank-one updates.

In the current eigenbasis, adding ``z z'`` to the matrix gives a diagonal matrix plus a rank-one
term. Its eigenvalues are the roots of the secular equation
``1 + sum(z ** 2 / (values - x)) = 0``, one above each current eigenvalue (Bunch, Nielsen and
Sorensen, "Rank-one modification of the symmetric eigenproblem", 1978).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_ROUNDING_TOLERANCE = 8 * np.finfo(float).eps


class Spectrum(NamedTuple):
    """Count and mean of a set of vectors, with the eigenpairs of their centred scatter matrix."""

    size: int
    mean: np.ndarray
    values: np.ndarray  # eigenvalues in ascending order
    vectors: np.ndarray  # eigenvectors, one column per eigenvalue


def empty_spectrum(dimensions: int) -> Spectrum:
    """Return the spectrum of an empty set of vectors."""
    return Spectrum(0, np.zeros(dimensions), np.zeros(dimensions), np.eye(dimensions))


def with_rows(spectrum: Spectrum, rows: np.ndarray) -> Spectrum:
    """Return ``spectrum`` after centring ``rows`` and applying one rank-one update per row.

    If there are more rows than dimensions, the R factor of their QR decomposition is used instead.
    It has fewer rows and the same scatter matrix.
    """
    mean = rows[0] + (rows - rows[0]).mean(axis=0)
    centred = rows - mean
    directions = np.linalg.qr(centred, mode="r") if len(rows) > len(mean) else centred
    return _absorb(spectrum, len(rows), mean, directions)


def combined(one: Spectrum, other: Spectrum) -> Spectrum:
    """Merge two spectra by updating ``one`` with each eigenpair of ``other``."""
    return _absorb(
        one, other.size, other.mean, (other.vectors * np.sqrt(other.values)).T
    )


def rank_one_update(
    values: np.ndarray, vectors: np.ndarray, direction: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix's eigenpairs after adding the outer product of ``direction`` with itself."""
    z = direction @ vectors
    scale = max(values[-1], z @ z)
    if not scale:
        return values, vectors
    values = values / scale
    vectors = vectors.copy()
    z = z / np.sqrt(scale)
    active = _deflate(values, vectors, z)
    if active.any():
        poles = values[active]
        values[active], gaps = _solve_secular_equation(poles, z[active] ** 2)
        # Recompute z so that the computed roots are exact, which keeps the eigenvectors orthogonal
        # (Gu and Eisenstat, 1994).
        pole_diffs = poles - poles[:, None] - np.eye(len(poles))
        rotation = (
            np.copysign(np.sqrt(np.prod(gaps / pole_diffs, axis=0)), z[active]) / gaps
        )
        vectors[:, active] = vectors[:, active] @ (
            rotation.T / np.linalg.norm(rotation, axis=1)
        )
    order = np.argsort(values, kind="stable")
    return values[order] * scale, vectors[:, order]


def _absorb(
    spectrum: Spectrum, size: int, mean: np.ndarray, directions: np.ndarray
) -> Spectrum:
    """Merge a group into ``spectrum``: add its within-group, then the between-group scatter."""
    total_size = spectrum.size + size
    mean_diff = mean - spectrum.mean
    values = spectrum.values
    vectors = spectrum.vectors
    for direction in (
        *directions,
        mean_diff * np.sqrt(spectrum.size * size / total_size),
    ):
        values, vectors = rank_one_update(values, vectors, direction)
    return Spectrum(
        total_size, spectrum.mean + mean_diff * (size / total_size), values, vectors
    )


def _deflate(values: np.ndarray, vectors: np.ndarray, z: np.ndarray) -> np.ndarray:
    """Return a mask of the eigenpairs an update changes: those where ``z`` is not negligible.

    For repeated eigenvalues, a Householder reflection first concentrates ``z`` on one of their
    eigenvectors. This modifies ``vectors`` and ``z`` in place.
    """
    is_tied = np.concatenate(([False], np.diff(values) <= _ROUNDING_TOLERANCE, [False]))
    for first, last in np.flatnonzero(np.diff(is_tied)).reshape(-1, 2):
        tied = slice(first, last + 1)
        signed_norm = np.copysign(np.linalg.norm(z[tied]), z[last])
        if abs(signed_norm) > _ROUNDING_TOLERANCE:
            normal = np.append(z[first:last], z[last] + signed_norm)
            vectors[:, tied] -= np.outer(
                vectors[:, tied] @ normal, 2 * normal / (normal @ normal)
            )
            z[tied], z[last] = 0, -signed_norm
    return np.abs(z) * np.linalg.norm(z) > _ROUNDING_TOLERANCE


def _solve_secular_equation(
    poles: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all roots and the matrix ``gaps``, where ``gaps[i, j]`` is pole j minus root i.

    A root may be closer to a pole than floating point can resolve, so it is computed as an offset
    from the nearest pole. Each iteration fits a rational function with only the two adjacent poles
    and falls back to bisection if the step leaves the bracket.
    """
    widths = np.append(np.diff(poles), 2 * weights.sum())
    in_lower_half = (
        1 + (1 / (poles - poles[:, None] - widths[:, None] / 2)) @ weights >= 0
    )
    in_lower_half[-1] = True
    origins = np.where(in_lower_half, poles, np.roll(poles, -1))
    far_pole = np.where(in_lower_half, widths, -widths)
    shifted_poles = poles - origins[:, None]
    offsets = far_pole / 2
    lower = np.minimum(far_pole, 0)
    upper = np.maximum(far_pole, 0)
    while True:
        gaps = shifted_poles - offsets[:, None]
        lower_terms = np.minimum(1 / gaps, 0)
        upper_terms = np.maximum(1 / gaps, 0)
        residual = 1 + (lower_terms + upper_terms) @ weights
        lower = np.where(residual < 0, offsets, lower)
        upper = np.where(residual > 0, offsets, upper)
        midpoint = (lower + upper) / 2
        unconverged = np.abs(residual) > _ROUNDING_TOLERANCE * (
            1 + (upper_terms - lower_terms) @ weights
        )
        unconverged &= (lower < midpoint) & (midpoint < upper)
        if not unconverged.any():
            return origins + offsets, gaps

        slopes = lower_terms**2 @ weights, upper_terms**2 @ weights
        near_slope, far_slope = np.where(in_lower_half, slopes, slopes[::-1])
        near_weight = near_slope * offsets**2
        far_weight = far_slope * (far_pole - offsets) ** 2
        a = residual + near_slope * offsets - far_slope * (far_pole - offsets)
        b = a * far_pole + near_weight + far_weight
        sqrt_discriminant = np.sqrt(np.abs(b**2 - 4 * a * near_weight * far_pole))
        with np.errstate(divide="ignore", invalid="ignore"):
            root_forms = 2 * near_weight * far_pole / (b + sqrt_discriminant), (
                b - sqrt_discriminant
            ) / (2 * a)
        candidate = np.where(b > 0, *root_forms)
        next_offsets = np.where(
            (lower < candidate) & (candidate < upper), candidate, midpoint
        )
        offsets = np.where(unconverged, next_offsets, offsets)
