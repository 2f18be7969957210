"""Estimate the probability that a position's first download is restated within a week.

The model combines two components. The base rate depends on the download kind: the delay since
publication and whether the net positions look corrupted. A per-market factor measures how often
the market restates relative to those base rates. Both are shrunk towards the average when data
is sparse, so an unseen market gets the base rate.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdside.functions.binding import literal_map
from crowdside.functions.clock import local_day, second_of_day, timestamp_literal
from crowdside.operators.skew import join_broadcast_or_salted
from crowdside.schemas import NET_COLUMNS, POSITION_KEY, VERSION_COLUMNS
from crowdside.sources.scratch import checkpoint

HORIZON_HOURS = 168

# Prior weights for shrinkage, in downloads per kind and in expected restatements per market.
_KIND_PRIOR_WEIGHT = 20.0
_MARKET_PRIOR_WEIGHT = 8.0


def label_first_versions(updates: DataFrame) -> DataFrame:
    """Return each key's first download, labelled by whether its nets changed within the horizon.

    Versions are first deduplicated into distinct states; only the two earliest are needed.
    """
    states = updates.groupBy(*POSITION_KEY, *NET_COLUMNS).agg(
        F.min(F.struct(*VERSION_COLUMNS)).alias("since")
    )
    version_window = Window.partitionBy(*POSITION_KEY).orderBy("since")
    first_seen_at = F.col("since.fetched_at")
    is_restated = (
        F.lead(first_seen_at).over(version_window)
        <= first_seen_at + _horizon_interval()
    )
    return (
        states.withColumn("state_no", F.row_number().over(version_window))
        .where(F.col("state_no") <= 2)
        .withColumn("restated", F.coalesce(is_restated, F.lit(False)))
        .where(F.col("state_no") == 1)
        .select(
            *POSITION_KEY,
            *NET_COLUMNS,
            first_seen_at.alias("first_fetched_at"),
            "restated",
        )
    )


def predict_restatements(updates: DataFrame, cutoff: datetime) -> DataFrame:
    """Score keys first fetched at or after ``cutoff``, training on horizons that end before it."""
    first_versions = checkpoint(
        label_first_versions(updates)
        .withColumn("kind", _download_kind())
        .drop(*NET_COLUMNS)
    )
    training_rows = first_versions.where(
        F.col("first_fetched_at") + _horizon_interval() < timestamp_literal(cutoff)
    )
    base_rate = _base_rate(training_rows)
    factor = (F.count_if("restated") + _MARKET_PRIOR_WEIGHT) / (
        F.sum(base_rate) + _MARKET_PRIOR_WEIGHT
    )
    market_factors = checkpoint(
        training_rows.groupBy("market_id").agg(factor.alias("factor"))
    )
    scoring_rows = first_versions.where(
        F.col("first_fetched_at") >= timestamp_literal(cutoff)
    )
    # Scale the hazard rather than the probability so that the result stays below 1.
    probability = 1 - F.pow(1 - base_rate, F.coalesce("factor", F.lit(1.0)))
    return join_broadcast_or_salted(
        scoring_rows, market_factors, ["market_id"], market_factors.count(), "left"
    ).select(
        *POSITION_KEY, "first_fetched_at", "restated", probability.alias("probability")
    )


def _download_kind() -> Column:
    """Categorize a download by timing (same-day hour or delay bucket) and null or all-zero nets."""
    age_days = F.datediff(local_day("first_fetched_at"), "report_date")
    hour = F.floor(second_of_day("first_fetched_at") / 3600).cast("string")
    timing = (
        F.when(age_days <= 0, hour)
        .when(age_days == 1, "day")
        .when(age_days <= 7, "week")
        .otherwise("later")
    )
    nets = F.array(*NET_COLUMNS)
    is_damaged = F.exists(nets, lambda net: net.isNull()) | F.forall(
        nets, lambda net: net == 0
    )
    return F.concat_ws(" ", timing, F.when(is_damaged, "damaged"))


def _base_rate(training_rows: DataFrame) -> Column:
    """Return the smoothed restatement rate for each row's ``kind``. Collects at most 54 kinds."""
    kind_counts = (
        training_rows.groupBy("kind")
        .agg(F.count("*"), F.count_if("restated"))
        .collect()
    )
    global_rate = (sum(n_restated for _, _, n_restated in kind_counts) + 1) / (
        sum(n for _, n, _ in kind_counts) + 2
    )
    rates = {
        kind: (n_restated + _KIND_PRIOR_WEIGHT * global_rate) / (n + _KIND_PRIOR_WEIGHT)
        for kind, n, n_restated in kind_counts
    }
    return F.coalesce(
        F.try_element_at(literal_map(rates, "double"), "kind"), F.lit(global_rate)
    )


def _horizon_interval() -> Column:
    return F.expr(f"INTERVAL {HORIZON_HOURS} HOURS")
