"""PCA whitening: project embeddings onto their principal components, scaled to unit variance.

Each task maintains the eigendecomposition of its partition with centred rank-one updates, and a
tree aggregation merges these spectra with further updates. A final pass over all rows projects the
covariance onto the leading eigenvectors, and solving that small problem (the Rayleigh-Ritz method)
removes the accumulated rounding error. The full covariance matrix is never materialised, and values
are centred before they are multiplied, so a large common offset does not reduce accuracy.

A vector is *valid* if it has the fitted number of dimensions and all its entries are finite and
below 1e140 in magnitude, so that their squares can be summed. Null and empty vectors are invalid.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdside.llm.corpus import with_batch_columns
from crowdside.llm.spectra import Spectrum, combined, empty_spectrum, with_rows
from crowdside.llm.totals import aggregate_array
from crowdside.llm.words import counts_to_offsets

_MAX_ENTRY_MAGNITUDE = 1e140
_FAN_IN = 16

# Refining a few extra vectors separates the last requested component from close neighbours.
_OVERSAMPLING_VECTORS = 8

# A variance below this fraction of the largest is indistinguishable from rounding error.
_MIN_VARIANCE = 1e-12

_SPECTRUM_SCHEMA = "part long, size long, mean binary, values binary, vectors binary"


@dataclass(frozen=True)
class WhiteningModel:
    """The ``mean`` and leading principal ``components`` (one per column) of ``size`` vectors.

    ``variances`` are the components' population variances (divisor ``size``), in descending order.
    """

    size: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


def fit_whitening(
    df: DataFrame,
    components: int,
    column: str = "embedding",
    dimensions: int | None = None,
    block_bytes: int = 32 << 20,
) -> WhiteningModel:
    """Fit up to ``components`` principal components on all valid vectors, including duplicates.

    ``dimensions`` defaults to the most common length, the larger on a tie. Zero-variance directions
    cannot be scaled and are dropped, so an empty table or identical vectors yield no components.
    Tied variances get an arbitrary orthonormal basis of their eigenspace, and each component's
    largest-magnitude entry is positive. A task centres about ``block_bytes`` of vectors at a time.
    """
    if components < 1:
        raise ValueError("components must be positive")
    vectors = df.select(_to_double_array(column).alias("vector"))
    dimensions = dimensions or _most_common_length(vectors)
    spectrum = _compute_spectrum(vectors, dimensions, block_bytes)
    if not spectrum.values.any():
        return WhiteningModel(
            spectrum.size, spectrum.mean, spectrum.vectors[:, :0], np.zeros(0), 0.0
        )

    basis = spectrum.vectors[:, -(components + _OVERSAMPLING_VECTORS) :]
    variances, rotation = np.linalg.eigh(
        _projected_covariance(vectors, spectrum.mean, basis)
    )
    selected = np.flatnonzero(variances > _MIN_VARIANCE * variances[-1])[::-1][
        :components
    ]
    axes = basis @ rotation[:, selected]
    axes *= np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(selected))])
    total_variance = spectrum.values.sum() / spectrum.size
    return WhiteningModel(
        spectrum.size, spectrum.mean, axes, variances[selected], total_variance
    )


def whiten(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add a ``whitened`` column with one value per component, or null for invalid vectors.

    Rows are transformed independently, so there are no constraints on the other columns.
    """
    projection = model.components / np.sqrt(model.variances)
    mean = model.mean
    projection_bc = df.sparkSession.sparkContext.broadcast(projection)

    def project(vectors: pa.Array) -> list[pa.Array]:
        is_valid, matrix = _filter_valid_vectors(vectors, len(mean))
        whitened = (matrix - mean) @ projection_bc.value
        offsets = counts_to_offsets(is_valid * whitened.shape[1]).astype(np.int32)
        return [
            pa.ListArray.from_arrays(
                offsets, whitened.ravel(), mask=pa.array(~is_valid)
            )
        ]

    return with_batch_columns(
        df, _to_double_array(column), project, "whitened array<double>"
    )


def identity_error(whitened: DataFrame, components: int) -> float:
    """Return the maximum absolute deviation of the covariance of ``whitened`` from the identity."""
    if not components:
        return 0.0
    vectors = whitened.select(F.col("whitened").alias("vector"))
    identity = np.eye(components)
    covariance = _projected_covariance(vectors, np.zeros(components), identity)
    return float(np.abs(covariance - identity).max())


def _compute_spectrum(
    vectors: DataFrame, dimensions: int, block_bytes: int
) -> Spectrum:
    def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        buffer = []
        for batch in batches:
            buffer.append(_filter_valid_vectors(batch["vector"], dimensions)[1])
            if sum(matrix.nbytes for matrix in buffer) >= block_bytes:
                yield np.concatenate(buffer)
                buffer = []
        if buffer:
            yield np.concatenate(buffer)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = reduce(
            with_rows, filter(len, iter_blocks(batches)), empty_spectrum(dimensions)
        )
        if spectrum.size:
            yield _serialize_spectrum(TaskContext.get().partitionId(), spectrum)

    def merge_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        partial_spectra = map(_deserialize_spectrum, group.sort_by("part").to_pylist())
        return pa.table(
            _serialize_spectrum(key[0].as_py(), reduce(combined, partial_spectra))
        )

    spectra = vectors.mapInArrow(fit_partition, _SPECTRUM_SCHEMA)
    n_partitions = vectors.rdd.getNumPartitions()
    while True:
        n_partitions = max(1, math.ceil(n_partitions / _FAN_IN))
        grouped = spectra.withColumn("group", F.col("part") % n_partitions)
        grouped = grouped.repartition(n_partitions, "group").groupBy("group")
        spectra = grouped.applyInArrow(merge_group, _SPECTRUM_SCHEMA)
        if n_partitions == 1:
            return next(
                map(_deserialize_spectrum, spectra.collect()),
                empty_spectrum(dimensions),
            )


def _projected_covariance(
    vectors: DataFrame, centre: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Return the valid vectors' covariance in ``basis``; ``centre`` may be an approximate mean."""

    def accumulate_moments(moments: np.ndarray, batch: pa.RecordBatch) -> None:
        projected = (
            _filter_valid_vectors(batch["vector"], len(centre))[1] - centre
        ) @ basis
        augmented = np.insert(projected, 0, 1.0, axis=1)
        moments += augmented.T @ augmented

    moments = aggregate_array(
        vectors, accumulate_moments, (basis.shape[1] + 1,) * 2, float
    )
    moments /= max(moments[0, 0], 1)
    return moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])


def _filter_valid_vectors(
    vectors: pa.Array, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a validity mask for ``vectors`` and a matrix with one row per valid vector."""
    is_valid = pc.list_value_length(vectors).fill_null(0).to_numpy() == dimensions
    entries = vectors.filter(is_valid).flatten().to_numpy(zero_copy_only=False)
    matrix = entries.reshape(-1, dimensions)
    is_finite = (np.abs(matrix) < _MAX_ENTRY_MAGNITUDE).all(axis=1)
    is_valid[is_valid] = is_finite
    return is_valid, matrix[is_finite]


def _most_common_length(vectors: DataFrame) -> int:
    length_counts = (
        vectors.groupBy(F.size("vector").alias("length")).count().where("length > 0")
    )
    most_common = length_counts.orderBy(F.desc("count"), F.desc("length")).first()
    return most_common["length"] if most_common else 1


def _to_double_array(column: str) -> Column:
    return F.col(column).cast("array<double>")


def _serialize_spectrum(part: int, spectrum: Spectrum) -> pa.RecordBatch:
    binary_columns = {
        name: [getattr(spectrum, name).tobytes()] for name in Spectrum._fields[1:]
    }
    return pa.record_batch({"part": [part], "size": [spectrum.size]} | binary_columns)


def _deserialize_spectrum(row: dict) -> Spectrum:
    mean, values, vectors = (np.frombuffer(row[name]) for name in Spectrum._fields[1:])
    return Spectrum(row["size"], mean, values, vectors.reshape(len(mean), -1))
