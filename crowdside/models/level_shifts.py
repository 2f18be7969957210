"""Detect persistent level shifts in retail series using binary segmentation."""

from __future__ import annotations

from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdside.operators.series import build_retail_series
from crowdside.schemas import SERIES_KEY


def retail_level_shifts(
    positions: DataFrame, min_rows: int = 20, min_gain: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Split each series into segments of at least ``min_rows`` rows with clearly different means.

    A segment is split at the point that most reduces the squared error, provided the reduction
    exceeds ``min_gain`` times the error of the whole series. A series has at most one row per
    calendar day, so it is small enough to pass to the UDF as a single array.
    """

    @F.arrow_udf("array<struct<start: int, stop: int, mean: double>>")
    def segment_series(series: pa.Array) -> pa.Array:
        segment_type = pa.struct(
            [("start", pa.int32()), ("stop", pa.int32()), ("mean", pa.float64())]
        )
        segments = [
            _find_segments(values, min_rows, min_gain) for values in series.to_pylist()
        ]
        return pa.array(segments, pa.list_(segment_type))

    dates = F.col("report_date")
    start = F.col("start")
    stop = F.col("stop")
    return (
        build_retail_series(positions)
        .groupBy(*SERIES_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("report_date", "retail_net"))).alias(
                "rows"
            )
        )
        .select(
            *SERIES_KEY, "rows.report_date", F.inline(segment_series("rows.retail_net"))
        )
        .select(
            *SERIES_KEY,
            dates[start].alias("start_date"),
            dates[stop - 1].alias("end_date"),
            (stop - start).cast("bigint").alias("n_days"),
            F.col("mean").alias("mean_retail_net"),
        )
    )


def _find_segments(
    values: list[int], min_rows: int, min_gain: Fraction
) -> list[tuple[int, int, float]]:
    """Segment ``values``, screening splits in floating point and ranking the best ones exactly."""
    prefix_sums = [0, *accumulate(values)]
    float_prefix_sums = np.array(prefix_sums, float)
    total_error = sum(value * value for value in values) - Fraction(
        prefix_sums[-1] ** 2, len(values)
    )

    def split_segment(start: int, stop: int) -> list[tuple[int, int, float]]:
        size = stop - start
        total = prefix_sums[stop] - prefix_sums[start]

        def gain(split: int) -> Fraction:
            """Return the reduction in squared error from splitting at index ``split``."""
            cusum = (
                size * (prefix_sums[split] - prefix_sums[start])
                - (split - start) * total
            )
            return Fraction(cusum * cusum, (split - start) * (stop - split) * size)

        best_split = max(
            _find_candidate_splits(float_prefix_sums, start, stop, min_rows),
            key=gain,
            default=None,
        )
        if best_split is not None and gain(best_split) > min_gain * total_error:
            return split_segment(start, best_split) + split_segment(best_split, stop)
        return [(start, stop, total / size)]

    return split_segment(0, len(values))


def _find_candidate_splits(
    prefix_sums: np.ndarray, start: int, stop: int, min_rows: int
) -> list[int]:
    """Return the splits that may have the highest gain, given rounding error in ``prefix_sums``."""
    splits = np.arange(start + min_rows, stop - min_rows + 1)
    size = stop - start
    cusum = np.abs(
        size * (prefix_sums[splits] - prefix_sums[start])
        - (splits - start) * (prefix_sums[stop] - prefix_sums[start])
    )
    tolerance = (
        16 * np.finfo(float).eps * size * np.abs(prefix_sums[start : stop + 1]).max()
    )
    scale = np.sqrt((splits - start) * (stop - splits))
    return splits[
        (cusum + tolerance) / scale > np.max((cusum - tolerance) / scale, initial=0)
    ].tolist()
