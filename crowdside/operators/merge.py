"""Upsert rows by key and version, and preview the outcome of a merge.

The latest version of a key replaces the entire row, regardless of arrival order. A merge is
therefore idempotent, and safe to split into batches or replay after a failure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdside.functions.nets import retail_net
from crowdside.functions.numbers import nan_to_null
from crowdside.operators.skew import find_hot_keys, estimate_num_partitions
from crowdside.schemas import PUBLISHED_RATIO_COLUMNS, VERSION_COLUMNS

MERGE_OUTCOMES = ("inserted", "modified", "unchanged", "outdated")

# A newer version replaces the stored row even if its values are the same.
REPLACING_OUTCOMES = ("modified", "unchanged")


def derive_retail_net(positions: DataFrame) -> DataFrame:
    """Add the derived ``retail_net`` column that stored position rows include."""
    return positions.withColumn("retail_net", retail_net())


def without_nan(ratios: DataFrame) -> DataFrame:
    """Replace NaN ratios with null, which is how missing ratios are stored."""
    return ratios.withColumns(
        {name: nan_to_null(name) for name in PUBLISHED_RATIO_COLUMNS}
    )


def union_stored_and_incoming(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union stored and incoming rows, flagging their source with ``is_stored``."""
    return stored.withColumn("is_stored", F.lit(True)).unionByName(
        incoming.withColumn("is_stored", F.lit(False)), allowMissingColumns=True
    )


def precedence(rows: DataFrame) -> Column:
    """Build the deduplication sort key: version, then stored over incoming, then row index."""
    tie_breakers = [name for name in ("is_stored", "row_idx") if name in rows.columns]
    return F.struct(*VERSION_COLUMNS, *tie_breakers)


def newest(
    rows: DataFrame, keys: Sequence[str], order: Column | str | None = None
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order`` (default: ``precedence``).

    With partial aggregation, each task shuffles one row per key however many versions it holds.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    latest = F.max_by(
        F.struct(*value_cols), precedence(rows) if order is None else order
    )
    return rows.groupBy(*keys).agg(latest.alias("winner")).select(*keys, "winner.*")


def merge(stored: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``incoming`` into ``stored``: insert new keys and update those with a newer version.

    ``incoming`` is deduplicated first, so each key has at most two rows. Stored rows are then
    shuffled only once, into even range partitions on ``keys`` that can be written directly.
    """
    candidates_df = union_stored_and_incoming(
        stored, newest(incoming, keys)
    ).repartitionByRange(*keys)
    return newest(candidates_df, keys).select(*stored.columns)


def anti_join_on_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` whose keys are not in ``other``, using null-safe equality."""
    return _null_safe_join(rows, other, keys, "left_anti")


def _null_safe_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    other_keys_df = other.selectExpr(*(f"{key} AS other_{key}" for key in keys))
    join_condition = F.expr(" AND ".join(f"{key} <=> other_{key}" for key in keys))
    return rows.join(other_keys_df, join_condition, how)


def classify_merge_outcomes(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return the latest ``incoming`` row for each key, with the ``outcome`` of merging it."""
    combined_df = union_stored_and_incoming(stored, incoming)
    record = F.struct(
        F.struct(*VERSION_COLUMNS).alias("version"),
        F.struct(*value_cols).alias("values"),
    )
    is_stored = F.col("is_stored")
    old = F.col("old")
    new = F.col("new")
    outcome = (
        F.when(old.isNull(), "inserted")
        .when(new["version"] <= old["version"], "outdated")
        .when(new["values"] != old["values"], "modified")
        .otherwise("unchanged")
    )
    return (
        combined_df.groupBy(*keys)
        .agg(
            F.max(F.when(is_stored, record)).alias("old"),
            F.max_by(record, F.when(~is_stored, precedence(combined_df))).alias("new"),
        )
        .where(new.isNotNull())
        .select(*keys, "new.values.*", "new.version.*", outcome.alias("outcome"))
    )


def count_outcomes(outcomes: DataFrame) -> DataFrame:
    """Count the keys with each merge outcome, per market."""
    return outcomes.groupBy("market_id").agg(
        F.count("*").alias("rows_total"),
        *(
            F.count_if(F.col("outcome") == name).alias(f"rows_{name}")
            for name in MERGE_OUTCOMES
        ),
    )


def count_changes(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Count the inserted, modified, unchanged and outdated keys of a merge, per market."""
    return count_outcomes(classify_merge_outcomes(stored, incoming, keys, value_cols))


def find_duplicate_keys(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Find the keys that appending ``incoming`` to ``stored``, instead of merging, would duplicate.

    Counting distinct payloads keeps nearly every row in a hash table, so rows are first
    repartitioned by key, with the partition count sized to the input. A hot key's payloads are
    spread across all partitions. Both inputs are read repeatedly; checkpoint any expensive one.
    """
    combined_df = union_stored_and_incoming(
        stored.select(*keys, "payload_id"), incoming.select(*keys, "payload_id")
    )
    num_partitions = estimate_num_partitions(combined_df)
    hot_keys_df = find_hot_keys(combined_df, keys, tasks=num_partitions)
    unskewed_df = (
        combined_df
        if hot_keys_df is None
        else anti_join_on_keys(combined_df, hot_keys_df, keys)
    )
    duplicates_df = _aggregate_duplicate_keys(
        unskewed_df.repartition(num_partitions, *keys), keys, F.count("*")
    )
    if hot_keys_df is None:
        return duplicates_df
    skewed_df = _count_copies_per_partition(
        _null_safe_join(combined_df, hot_keys_df, keys, "left_semi"), num_partitions
    )
    by_payload_df = skewed_df.repartition(num_partitions, *keys, "payload_id")
    return duplicates_df.unionByName(
        _aggregate_duplicate_keys(by_payload_df, keys, F.sum("copies"))
    )


def _count_copies_per_partition(rows: DataFrame, num_partitions: int) -> DataFrame:
    """Count the ``copies`` of each distinct row per input partition, which bounds the group size."""
    tagged_df = rows.withColumn("origin", F.spark_partition_id())
    repartitioned_df = tagged_df.repartition(num_partitions, *tagged_df.columns)
    return (
        repartitioned_df.groupBy(*tagged_df.columns)
        .agg(F.count("*").alias("copies"))
        .drop("origin")
    )


def _aggregate_duplicate_keys(
    rows: DataFrame, keys: Sequence[str], n_rows: Column
) -> DataFrame:
    return (
        rows.groupBy(*keys)
        .agg(
            n_rows.alias("n_rows"),
            F.count_distinct("payload_id").alias("n_payloads"),
            F.max("is_stored").alias("is_stored"),
        )
        .where(F.col("n_rows") > 1)
    )
