"""History that a merge overwrites: earlier versions of positions and ratios, and when each was known."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdside.functions.clock import timestamp_literal
from crowdside.functions.nets import nets_struct, retail_net
from crowdside.operators.merge import (
    newest,
    union_stored_and_incoming,
    precedence,
    without_nan,
)
from crowdside.operators.timeline import Timeline, apply_over_timelines
from crowdside.schemas import (
    FIGURE_COLUMNS,
    MARKET_DAY_KEY,
    NET_COLUMNS,
    POSITION_KEY,
    VERSION_COLUMNS,
)


def position_version_history(updates: DataFrame) -> DataFrame:
    """Return every version of each position with its validity interval (SCD Type 2).

    Consecutive fetches with the same nets collapse into one version. Downloads that share a
    timestamp are deduplicated to the last one, so no interval is empty.
    """
    fetches = updates.select(*POSITION_KEY, *VERSION_COLUMNS, *NET_COLUMNS)
    return apply_over_timelines(
        fetches, POSITION_KEY, ["fetched_at"], _collapse_to_versions, collapse=newest
    )


def _collapse_to_versions(fetches: DataFrame, timeline: Timeline) -> DataFrame:
    is_change = F.col("is_change")
    is_end = F.col("is_end")
    lagged_df = timeline.previous(fetches, "before", nets_struct())
    flagged_df = lagged_df.withColumn(
        "is_change", ~F.col("before").eqNullSafe(nets_struct())
    )
    numbered_df = timeline.running_sum(flagged_df, state_no=is_change.cast("int"))

    # Emit the fetch that starts a version twice, so that it also closes the previous version.
    end_flags = F.when(is_change & (F.col("state_no") > 1), F.lit([False, True]))
    version_no = (F.col("state_no") - is_end.cast("int")).cast("int")
    started_at = F.when(is_change & ~is_end, F.col("fetched_at"))
    return (
        numbered_df.withColumn("is_end", F.explode(end_flags.otherwise(F.lit([False]))))
        .groupBy(*POSITION_KEY, version_no.alias("version_no"))
        .agg(
            *(
                F.max_by(name, started_at).alias(name)
                for name in (*NET_COLUMNS, "payload_id")
            ),
            F.max(started_at).alias("valid_from"),
            F.max(F.when(is_end, F.col("fetched_at"))).alias("valid_to"),
            F.count_if(~is_end).alias("n_fetches"),
        )
        .select(
            *POSITION_KEY,
            "version_no",
            *NET_COLUMNS,
            retail_net().alias("retail_net"),
            "valid_from",
            "valid_to",
            "payload_id",
            "n_fetches",
        )
    )


def ratio_restatements(ratios: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the old and new value of every figure that changed from the previous version."""

    def with_previous(df: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.previous(df, "before", F.struct("payload_id", *FIGURE_COLUMNS))

    def diff_figure(figure: str) -> Column:
        old, new = F.col("before")[figure], F.col(figure)
        return F.struct(
            F.lit(figure).alias("figure"),
            old.cast("double").alias("old_value"),
            new.cast("double").alias("new_value"),
            (~old.eqNullSafe(new)).alias("differs"),
        )

    versions_df = without_nan(union_stored_and_incoming(ratios, updates))
    return (
        apply_over_timelines(
            versions_df, MARKET_DAY_KEY, VERSION_COLUMNS, with_previous, collapse=newest
        )
        .where(F.col("before").dropFields("payload_id") != F.struct(*FIGURE_COLUMNS))
        .select(
            *MARKET_DAY_KEY,
            *VERSION_COLUMNS,
            F.inline(F.array(*map(diff_figure, FIGURE_COLUMNS))),
            F.col("before.payload_id").alias("previous_payload_id"),
        )
        .where("differs")
        .drop("differs")
    )


def positions_as_of(
    positions: DataFrame, updates: DataFrame, as_of: datetime
) -> DataFrame:
    """Return a point-in-time snapshot of positions at ``as_of``, with each row's final retail net.

    Each row feeds either the ``known`` or the ``later`` aggregate, so none is shuffled twice.
    """
    combined_df = union_stored_and_incoming(positions, updates)
    # The struct starts with the precedence fields, so no separate sort key has to be shuffled.
    record = precedence(combined_df)
    for name in NET_COLUMNS:
        record = record.withField(name, F.col(name))
    is_known = F.col("fetched_at") <= timestamp_literal(as_of)
    known = F.col("known")
    final_nets = nets_struct(F.coalesce("later", "known"))
    return (
        combined_df.groupBy(*POSITION_KEY)
        .agg(
            F.max(F.when(is_known, record)).alias("known"),
            F.max(F.when(~is_known, record)).alias("later"),
        )
        .where(known.isNotNull())
        .select(
            *POSITION_KEY,
            *(known[name].alias(name) for name in NET_COLUMNS),
            retail_net(known).alias("retail_net"),
            *(known[name].alias(name) for name in VERSION_COLUMNS),
            retail_net(final_nets).alias("final_retail_net"),
            (nets_struct(known) != final_nets).alias("restated"),
        )
    )
