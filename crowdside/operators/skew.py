"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Session configs: the minimum row count of a hot key, the maximum row count for broadcasting a
# narrow lookup table, and the target row count for a task that must hold all its rows in memory.
HOT_KEY_ROWS_CONF = "spark.crowdside.hotKeyRows"
BROADCAST_ROWS_CONF = "spark.crowdside.broadcastRows"
TASK_ROWS_CONF = "spark.crowdside.taskRows"
_CONF_DEFAULTS = {
    HOT_KEY_ROWS_CONF: "50000",
    BROADCAST_ROWS_CONF: "500000",
    TASK_ROWS_CONF: "500000",
}

# Splits of a hot key are hash-partitioned across tasks, so they must be small to balance evenly.
SPLITS_PER_TASK = 8

# The sample fraction is chosen so that a key at the hot key threshold appears about this often.
_SAMPLES_PER_HOT_KEY = 50


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    min_rows: int | None = None,
    tasks: int | None = None,
) -> DataFrame | None:
    """Return the keys larger than an average shuffle task, with a broadcast hint, or ``None``.

    There are at most as many hot keys as tasks. They are estimated from a sample of the key
    columns and only select an execution strategy, so a wrong estimate affects performance but
    never correctness. The ``pieces`` column is the number of splits for each key. A key with fewer
    than ``min_rows`` rows is never hot. ``min_rows`` and ``tasks`` default to the session config.
    """
    min_rows, tasks = min_rows or _get_int_conf(
        df, HOT_KEY_ROWS_CONF
    ), tasks or get_shuffle_partitions(df)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    top_keys = (
        df.select(*keys)
        .sample(fraction=fraction, seed=0)
        .groupingSets([keys, []], *keys)
        .agg(F.count("*").alias("seen"), F.grouping_id().alias("is_total"))
        .where(F.col("seen") >= min_rows * fraction)
        .orderBy(F.desc("is_total"), F.desc("seen"))
        .limit(1 + tasks)
        .toArrow()
    )
    total, *key_counts = top_keys["seen"].to_pylist() or [0]
    split_counts = [
        SPLITS_PER_TASK * tasks * count // total
        for count in key_counts
        if count * tasks >= total
    ]
    if not split_counts:
        return None
    hot_keys = (
        top_keys.slice(1, len(split_counts))
        .select(list(keys))
        .append_column("pieces", [split_counts])
    )
    return F.broadcast(df.sparkSession.createDataFrame(hot_keys))


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sized_by: DataFrame | None = None,
    hot_rows: int | None = None,
    salt_by: Column | None = None,
) -> DataFrame:
    """Inner or left join to ``lookup_df``, which has one row per key, salting the hot keys.

    Only the lookup rows of hot keys are replicated. ``sized_by`` is an optional DataFrame with the
    same keys as ``df`` that is cheaper to sample. ``hot_rows`` is passed to ``find_hot_keys`` as
    ``min_rows``. The salt is a hash of ``salt_by``, or of all columns of ``df`` by default.
    """
    keys = list(keys)
    hot_keys_df = find_hot_keys(df if sized_by is None else sized_by, keys, hot_rows)
    if hot_keys_df is None:
        return df.join(lookup_df, keys, how)
    num_salts = F.coalesce("pieces", F.lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return (
            side_df.join(hot_keys_df, keys, "left")
            .withColumn("salt", salt)
            .drop("pieces")
        )

    hash_cols = df.columns if salt_by is None else [salt_by]
    salted_df = add_salt(df, F.pmod(F.hash(*hash_cols), num_salts))
    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*keys, "salt"], how).drop("salt")


def join_broadcast_or_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    lookup_row_count: int,
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if ``lookup_row_count`` is within the threshold, else ``join_salted``."""
    if lookup_row_count <= broadcast_rows(df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return join_salted(df, lookup_df, keys, how)


def broadcast_rows(df: DataFrame) -> int:
    """Return the session's maximum row count for broadcasting a narrow table."""
    return _get_int_conf(df, BROADCAST_ROWS_CONF)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(df: DataFrame) -> int:
    """Count a narrow ``df`` and return enough partitions to fit in memory, at least one per core.

    Spark sizes partitions by compressed bytes, but narrow rows take many times more space in
    memory, and it never increases the session's configured partition count.
    """
    required_partitions = math.ceil(df.count() / _get_int_conf(df, TASK_ROWS_CONF))
    return max(required_partitions, df.sparkSession.sparkContext.defaultParallelism)


def _get_int_conf(df: DataFrame, name: str) -> int:
    return int(df.sparkSession.conf.get(name, _CONF_DEFAULTS[name]))
