"""Exact deduplication by deterministic naming, with no risk of hash collisions.

Texts are split into fixed-size blocks, and sorting assigns equal blocks the same integer id, or
*name*. Adjacent pairs of ids are then assigned ids in the same way, level by level, until each
document has a single id (Karp, Miller and Rosenberg, "Rapid Identification of Repeated Patterns",
1972). Two texts are equal if and only if they finish on the same level with the same id. The text
is shuffled once, as blocks, and each subsequent level is half the size of the previous one.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdside.functions.binding import let
from crowdside.llm.corpus import (
    HOT_KEY_ROWS,
    Stage,
    join_doc_results,
    select_texts_with_id,
    skew_safe_join,
    with_struct_fields,
    workspace,
)
from crowdside.llm.words import WHITESPACE_CHARS
from crowdside.operators.skew import find_hot_keys
from crowdside.sources.scratch import checkpoint

# Values are hash-partitioned into this many buckets, each sorted independently. The hash only
# selects the bucket; within a bucket, the actual values are compared.
_BUCKETS = 1 << 24

# Matches any whitespace run except a single space, for which replacement would be a no-op.
_NON_CANONICAL_WHITESPACE = rf"[{WHITESPACE_CHARS}](?:[{WHITESPACE_CHARS}]+|(?<! ))"


def find_exact_duplicates(docs: DataFrame, block_bytes: int = 4096) -> DataFrame:
    """Add ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``identity``.

    Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space.
    In each group, the document with the smallest id, ``keep_id``, is marked ``kept``. Null and
    empty texts form one group. ``identity`` holds the final level and name, which are comparable
    within one result and independent of partitioning. ``text_sha256`` is the hash of the normalised
    text, provided for external use and not used for matching. Repeated rows count once in
    ``group_size``. Rows with a null ``doc_id`` are kept ungrouped, with the other new columns null.
    """
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    with workspace(docs.sparkSession) as stage:
        names, is_skewed = _assign_value_ids(
            _split_into_blocks(select_texts_with_id(docs), block_bytes), True, stage
        )
        finished_dfs = []
        for level in count():
            identity = F.struct(F.lit(level).alias("level"), "name").alias("identity")
            finished_dfs.append(
                names.where("last = 0").select("doc_id", "text_sha256", identity)
            )
            pending_df = names.where("last > 0")
            if pending_df.isEmpty():
                break
            # A pair is never more frequent than its halves, so a level can only be skewed if the
            # previous one was.
            names, is_skewed = _assign_value_ids(
                _pair_adjacent_ids(pending_df), is_skewed, stage
            )

        min_identity = F.min(F.struct("identity", "text_sha256")).alias("least")
        identities = (
            reduce(DataFrame.union, finished_dfs).groupBy("doc_id").agg(min_identity)
        )
        identities = stage(
            identities.select("doc_id", "least.text_sha256", "least.identity.*")
        )
        groups = identities.groupBy("level", "name").agg(
            F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
        )
        results = skew_safe_join(identities, groups, "level", "name").select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("doc_id") == F.col("keep_id")).alias("kept"),
            "text_sha256",
            F.struct("level", "name").alias("identity"),
        )
        return join_doc_results(docs, checkpoint(results)).withColumn(
            "kept", F.coalesce("kept", F.lit(True))
        )


def _split_into_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per block: its ``value``, its index ``place`` and the ``last`` block index."""

    def split_and_hash(data: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(data), F.lit(1)), F.lit(block_bytes)
        )
        blocks = F.transform(
            starts, lambda start: F.substring(data, start, block_bytes)
        )
        return F.struct(blocks.alias("blocks"), F.sha2(data, 256).alias("digest"))

    normalised = F.regexp_replace("text", _NON_CANONICAL_WHITESPACE, " ").cast("binary")
    blocks = with_struct_fields(texts, let(normalised, split_and_hash)).withColumn(
        "last", F.size("blocks") - 1
    )
    blocks = blocks.select("*", F.posexplode("blocks").alias("place", "value"))
    digest = F.when(F.col("place") == 0, F.col("digest"))
    return blocks.select(
        "doc_id", "last", "place", "value", digest.alias("text_sha256")
    )


def _pair_adjacent_ids(names: DataFrame) -> DataFrame:
    """Pair adjacent ids into the next level's ``value``, padding an unpaired last id with -1."""
    is_left = F.col("place") % 2 == 0
    left = F.max(F.when(is_left, F.col("name")))
    right = F.max(F.when(is_left, -1).otherwise(F.col("name")))
    parent_indices = [
        F.shiftright(col_name, 1).alias(col_name) for col_name in ("last", "place")
    ]
    return names.groupBy("doc_id", *parent_indices).agg(
        F.struct(left.alias("left"), right.alias("right")).alias("value"),
        F.max("text_sha256").alias("text_sha256"),
    )


def _assign_value_ids(
    df: DataFrame, may_be_skewed: bool, stage: Stage
) -> tuple[DataFrame, bool]:
    """Replace ``value`` with ``name``, an id built from its bucket and its dense rank there.

    Hot buckets are deduplicated before sorting, which produces the same ids. Returns the result
    and whether any hot bucket was found.
    """
    df = df.withColumn("bucket", F.pmod(F.xxhash64("value"), F.lit(_BUCKETS)))
    rank = F.dense_rank().over(Window.partitionBy("bucket").orderBy("value"))
    value_id = rank.cast("long") * _BUCKETS + F.col("bucket")
    hot_buckets = find_hot_keys(df, ["bucket"], HOT_KEY_ROWS) if may_be_skewed else None
    if hot_buckets is None:
        return stage(df.withColumn("name", value_id).drop("bucket", "value")), False
    hot_df = stage(df.join(hot_buckets, "bucket", "semi"))
    id_lookup = (
        hot_df.select("bucket", "value")
        .distinct()
        .select("value", value_id.alias("name"))
    )
    cold_df = df.join(hot_buckets, "bucket", "anti").withColumn("name", value_id)
    result_df = cold_df.unionByName(skew_safe_join(hot_df, id_lookup, "value"))
    return stage(result_df.drop("bucket", "value")), True
