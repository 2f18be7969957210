"""Reconcile a landing folder with its manifests to find files that a stream cannot load.

The stream relies on manifests and never lists data files. As a result, it misses files that are not
in a manifest, fails on announced files that no longer exist, and stalls at a gap in a collector's
manifest sequence.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdside.functions.clock import local_day
from crowdside.operators.skew import join_broadcast_or_salted
from crowdside.sources.arrivals import ARRIVALS
from crowdside.sources.folder import Folder
from crowdside.sources.inputs import empty_table
from crowdside.sources.landing import parse_landing_paths, list_payloads, read_files
from crowdside.sources.listing import resolve_filesystem, walk_files
from crowdside.sources.scratch import checkpoint

# Statuses of files that are delivered to the stream.
DELIVERED_STATUSES = ("announced", "repeated")

_MANIFEST_PATH_PATTERN = r"\A([^/]+)/([0-9]{10})\.txt\z"


def audit_arrivals(
    spark: SparkSession, folder: str, since: date | None = None
) -> DataFrame:
    """Return every document landed or announced on or after ``since``, with its ``status``.

    * ``missing``: announced but does not exist, so ``size`` is null;
    * ``stray``: exists but is not in any manifest;
    * ``blocked``: only in manifests after a sequence gap; ``waiting_for`` is the missing manifest;
    * ``repeated``: announced more than once, which slows the load but is otherwise harmless;
    * ``announced``: exists and is delivered exactly once.

    Document contents are not read. Manifests are listed before data files, so a file that lands
    during the audit may be reported as stray, but never as missing.
    """
    _, root = resolve_filesystem(spark, folder)
    start_day = since.isoformat() if since else ""
    announced_df = _read_manifest_entries(spark, folder).where(
        F.get(F.split("name", "/"), 1) >= start_day
    )
    landed_df = list_payloads(spark, folder, since=since).select(
        _relative_path(root).alias("name"), "size"
    )
    n_delivered = F.count_if(F.col("size").isNull() & F.col("waiting_for").isNull())
    status = (
        F.when(F.count("size") == 0, "missing")
        .when(n_delivered > 1, "repeated")
        .when(n_delivered == 1, "announced")
        .when(F.count("waiting_for") > 0, "blocked")
        .otherwise("stray")
    )
    files = (
        landed_df.unionByName(announced_df, allowMissingColumns=True)
        .groupBy("name")
        .agg(
            F.max("size").alias("size"),
            status.alias("status"),
            F.when(n_delivered == 0, F.min("waiting_for")).alias("waiting_for"),
        )
    )
    return parse_landing_paths(
        files.withColumn("path", F.concat(F.lit("/"), "name")), *files.columns
    )


def summarize_arrivals_by_day(audit_df: DataFrame) -> DataFrame:
    """Count files, distinct markets and total bytes by feed, fetch day and status."""
    return audit_df.groupBy(
        "feed", local_day("fetched_at").alias("fetch_day"), "status"
    ).agg(
        F.count("*").alias("n_files"),
        F.count_distinct("market_id").alias("n_markets"),
        F.sum("size").alias("n_bytes"),
    )


def _read_manifest_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Return each manifest entry's file ``name`` and the missing manifest blocking it, if any."""
    landing = Folder(spark, folder)
    if not landing.exists(ARRIVALS):
        return empty_table(spark, "name string, waiting_for string")
    filesystem, manifest_root = resolve_filesystem(spark, landing / ARRIVALS)
    collector, number = (
        F.regexp_extract(_relative_path(manifest_root), _MANIFEST_PATH_PATTERN, group)
        for group in (1, 2)
    )
    manifests = (
        walk_files(spark, filesystem, manifest_root)
        .withColumns({"collector": collector, "number": number.try_cast("long")})
        .where("number > 0")
    )
    next_numbers = checkpoint(_find_next_manifest_numbers(manifests))
    manifests = checkpoint(
        join_broadcast_or_salted(
            manifests, next_numbers, ["collector"], next_numbers.count()
        )
    )

    lines = F.split(F.make_valid_utf8(F.col("raw_bytes").cast("string")), "[\r\n]")
    missing_manifest = F.format_string(
        f"{ARRIVALS}/%s/%010d.txt", "collector", "awaited"
    )
    waiting_for = F.when(F.col("number") > F.col("awaited"), missing_manifest).alias(
        "waiting_for"
    )
    entries = read_files(manifests, folder).select(
        F.explode(lines).alias("line"), waiting_for
    )
    entries = entries.select(F.btrim("line", F.lit(" \t")).alias("name"), "waiting_for")
    segments = F.split("name", "/")
    return entries.where((F.size(segments) == 4) & ~F.array_contains(segments, ".."))


def _find_next_manifest_numbers(manifests: DataFrame) -> DataFrame:
    """Return each collector's lowest unused sequence number, without sorting its manifests."""
    candidates = F.explode(F.array(F.lit(1), F.col("number") + 1)).alias("number")
    unused = manifests.select("collector", candidates).subtract(
        manifests["collector", "number"]
    )
    return unused.groupBy("collector").agg(F.min("number").alias("awaited"))


def _relative_path(root: str) -> Column:
    return F.substr("path", F.lit(len(root) + 2))
