"""Anomaly detection for pending position updates whose nets were probably misparsed.

Stored and pending rows are aggregated into one consensus value per series and day. A day's
expected value is the median of its consensus and those of the two neighbouring days, which is
robust to a single bad day. The deviation scale is estimated per series and institution as the
median absolute daily change.

A net is suspect when reversing a known parsing error explains it: either the net is an outlier
and the correction brings it within tolerance, or the corrected value matches another download of
the same day and is closer to the expected value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdside.operators.merge import union_stored_and_incoming
from crowdside.operators.series import series_window
from crowdside.operators.skew import join_salted
from crowdside.schemas import INSTITUTIONS, NET_COLUMNS, POSITION_KEY, SERIES_KEY
from crowdside.sources.scratch import checkpoint

# Deviations, in median daily changes, at which a net is an outlier and at which it is suspect even
# without a known parsing error. The second uses the sum of the median changes of all three nets.
OUTLIER_THRESHOLD = 4.0
IMPLAUSIBLE_THRESHOLD = 12.0

# Maximum relative error from the expected value for a correction to explain an outlier.
_TOLERANCE = 0.5


def compute_expected_nets(positions: DataFrame, updates: DataFrame) -> DataFrame:
    """Return a struct of baseline statistics per institution for each day with pending updates.

    The struct holds the ``expected`` net, the series' median daily change as ``step``, and the
    ``low`` and ``high`` of the values reported for that day.
    """

    def build_daily_aggs(name: str) -> list[Column]:
        value = F.col(f"{name}_net").cast("double")
        n = F.count(f"{name}_net")
        stored_value = F.max(F.when(F.col("is_stored"), value))
        trimmed_mean = F.when(
            n > 2, (F.sum(value) - F.min(value) - F.max(value)) / (n - 2)
        )
        consensus = F.coalesce(
            stored_value, trimmed_mean, F.try_divide(F.sum(value), n)
        )
        low = F.min(value).alias(f"{name}_low")
        high = F.max(value).alias(f"{name}_high")
        return [consensus.alias(name), low, high]

    def value_at_offset(name: str, offset: int) -> Column:
        return F.lead(name, offset).over(series_window())

    def build_baseline(name: str) -> Column:
        before = F.coalesce(value_at_offset(name, -1), value_at_offset(name, 2), name)
        after = F.coalesce(value_at_offset(name, 1), value_at_offset(name, -2), name)
        median = F.greatest(
            F.least(before, after), F.least(F.greatest(before, after), name)
        )
        median_step = F.median(F.nullifzero(f"{name}_step")).over(
            Window.partitionBy(*SERIES_KEY)
        )
        return F.struct(
            median.alias("expected"),
            F.greatest(median_step, F.lit(1.0)).alias("step"),
            F.col(f"{name}_low").alias("low"),
            F.col(f"{name}_high").alias("high"),
        ).alias(name)

    daily_aggs = [column for name in INSTITUTIONS for column in build_daily_aggs(name)]
    return (
        union_stored_and_incoming(positions, updates)
        .groupBy(*POSITION_KEY)
        .agg(*daily_aggs, F.bool_or(~F.col("is_stored")).alias("is_waiting"))
        .withColumns(
            {
                f"{name}_step": F.abs(F.col(name) - value_at_offset(name, -1))
                for name in INSTITUTIONS
            }
        )
        .select(*POSITION_KEY, "is_waiting", *map(build_baseline, INSTITUTIONS))
        .where("is_waiting")
        .drop("is_waiting")
    )


def score_suspect_updates(positions: DataFrame, updates: DataFrame) -> DataFrame:
    """Annotate each distinct pending update with its most anomalous net and the likely cause.

    ``score`` is the deviation of that ``institution``'s net from ``expected_net``, in median daily
    changes. ``suspicion`` is ``missing_net``, ``silent_zero``, ``lost_sign``, ``slipped_digit``,
    ``implausible`` or null, and ``is_suspect`` is true when it is not null. Input columns are
    preserved, so rows that are not suspect can be merged directly.
    """
    distinct_updates = checkpoint(updates.distinct())
    baselines = compute_expected_nets(positions, distinct_updates)
    return (
        join_salted(distinct_updates, baselines, POSITION_KEY, sized_by=updates)
        .withColumns({f"{name}_suspicion": _suspicion(name) for name in INSTITUTIONS})
        .withColumn("worst", F.greatest(*map(_build_finding, INSTITUTIONS)))
        .select(*updates.columns, "worst.*")
    )


def _suspicion(institution: str) -> Column:
    net = F.col(f"{institution}_net").cast("double")
    baseline = F.col(institution)
    deviation = F.abs(net - baseline["expected"])
    is_outlier = deviation >= OUTLIER_THRESHOLD * baseline["step"]

    def is_explained_by(corrected: Column) -> Column:
        residual = F.abs(corrected - baseline["expected"])
        distance_to_reported = F.least(
            F.abs(corrected - baseline["low"]), F.abs(corrected - baseline["high"])
        )
        matches_reported = (distance_to_reported < 1) & (residual < deviation)
        return matches_reported | (
            is_outlier & (residual <= _TOLERANCE * F.abs(baseline["expected"]))
        )

    # The lambda also excludes these checks from whole-stage codegen, where the three institutions
    # together would generate a method too large for the JVM to compile.
    all_zero = F.forall(F.array(*NET_COLUMNS), lambda value: value == 0)
    total_step = sum(F.col(name)["step"] for name in INSTITUTIONS)
    without_last_digit = F.when(F.abs(net) >= 10, net / 10)
    return (
        F.when(net.isNull(), "missing_net")
        .when(deviation == 0, F.lit(None))
        .when((net == 0) & (all_zero | is_outlier), "silent_zero")
        .when(is_explained_by(-net), "lost_sign")
        .when(
            is_explained_by(without_last_digit) | is_explained_by(net * 10),
            "slipped_digit",
        )
        .when(deviation >= IMPLAUSIBLE_THRESHOLD * total_step, "implausible")
    )


def _build_finding(institution: str) -> Column:
    """Build a finding struct that sorts by ``is_suspect`` and then by ``score``."""
    suspicion = F.col(f"{institution}_suspicion")
    baseline = F.col(institution)
    return F.struct(
        suspicion.isNotNull().alias("is_suspect"),
        (
            F.abs(F.col(f"{institution}_net") - baseline["expected"]) / baseline["step"]
        ).alias("score"),
        suspicion.alias("suspicion"),
        F.lit(institution).alias("institution"),
        baseline["expected"].alias("expected_net"),
    )
