"""Sparse, day-indexed vector representation of series, for matrix operations on executors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from crowdside.functions.binding import let


def sparse_vector(day: Column, value: Column) -> Column:
    """Aggregate a series into a struct of sorted ``days`` and their ``values``, skipping nulls."""
    entry = F.struct(day.alias("day"), value.cast("double").alias("value"))
    return let(
        F.sort_array(F.collect_list(F.when(value.isNotNull(), entry))),
        lambda entries: F.struct(
            entries["day"].alias("days"), entries["value"].alias("values")
        ),
    )


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, n_dims: int | None = None, absent: float = 0.0
) -> np.ndarray:
    """Convert sparse vectors to a dense matrix with one row per vector.

    There is one column per day below ``n_dims``, or per distinct day if ``n_dims`` is None.
    """
    days, values = (pc.struct_field(vectors, name) for name in ("days", "values"))
    row_indices = np.repeat(
        np.arange(len(vectors)), np.asarray(pc.list_value_length(days))
    )
    column_indices = np.asarray(pc.list_flatten(days))
    if n_dims is None:
        distinct_days, column_indices = np.unique(column_indices, return_inverse=True)
        n_dims = len(distinct_days)
    matrix = np.full((len(vectors), n_dims), absent)
    matrix[row_indices, column_indices] = np.asarray(pc.list_flatten(values))
    return matrix
