"""A keyed, versioned Parquet table with upsert support.

Plain Parquet has no ``MERGE``, and overwriting partitions in place loses rows if a job fails
midway. Writes therefore never modify existing files. Each one writes the changed partitions to a
new folder, then commits a small version file that lists the current folders of every partition::

    <root>/<table>/data/<version>-<id>/period=2024-01-01_3/part-*.parquet
    <root>/<table>/versions/<version>.json

A partition (``part`` in the API) is a period or, in a table bucketed by market, one bucket of
markets within a period.

Readers see the previous version until the commit, so a failed write can simply be rerun.
Each table supports one writer at a time; a concurrent writer fails rather than overwrite a commit.
Superseded data folders may be expired, but version files must be retained.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Collection
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from crowdside.functions.clock import local_day
from crowdside.operators import merge
from crowdside.operators.lookups import filter_by_market
from crowdside.operators.skew import broadcast_rows
from crowdside.plans.parallel import run_concurrently
from crowdside.schemas import POSITIONS, RATIOS, VERSION_COLUMNS, TableSpec
from crowdside.sources.folder import Folder, find_last_file_number
from crowdside.sources.inputs import empty_table, read_table
from crowdside.sources.scratch import checkpoint

# A partition that appends have fragmented across this many folders is compacted into one.
MAX_FOLDERS_PER_PART = 32

# Period assigned to rows with a null date. It sorts before all other periods.
_UNDATED_PERIOD = "0000-00-00"

_PRE_WRITE_TRANSFORMS = {POSITIONS: merge.derive_retail_net, RATIOS: merge.without_nan}

# Collect dates and timestamps as epoch values to avoid Python's time zone handling and year limit.
_EPOCH_CONVERTERS = {
    "date": (F.unix_date, F.date_from_unix_date),
    "timestamp": (F.unix_micros, F.timestamp_micros),
}


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one table snapshot. Version 0 means the table has never been written."""

    number: int
    grain: str
    buckets: int = 1
    folders: dict[str, list[str]] = field(default_factory=dict)
    source_version: int = 0


class MergeChanges(NamedTuple):
    """A merge's change set. ``rows`` holds the latest incoming row per key and its ``outcome``.

    The other fields are observed metrics, so they need no extra job: row counts by outcome
    (``totals``), partitions with replaced rows (``replaced``) and those with inserts (``extend``).
    """

    rows: DataFrame
    totals: dict[str, int]
    replaced: Collection[str] = ()
    extend: Collection[str] = ()

    @property
    def winners(self) -> DataFrame:
        """The rows to write, excluding outdated ones."""
        return self.rows.where(F.col("outcome") != "outdated").drop("outcome")


def _version_file_path(number: int) -> str:
    return f"versions/{number:010d}.json"


class Table:
    """A stored table, pinned to the version it was opened at or last committed itself.

    Null keys match each other, and a null row version is older than any non-null one.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        grain: str,
        buckets: int,
        exports: str | None = None,
    ):
        self.spark, self.spec = spark, spec
        self._exports = Folder(spark, exports or root)
        self._folder = Folder(spark, f"{str(root).rstrip('/')}/{spec.name}")
        number = find_last_file_number(
            lambda number: self._folder.exists(_version_file_path(number))
        )
        self.version = self._load(number) if number else TableVersion(0, grain, buckets)

    def exists(self) -> bool:
        """Return whether the table has a committed version or a plain Parquet export."""
        return bool(self.version.number) or self._is_plain_export()

    def parts(self, market_id: int | None = None) -> list[str]:
        """List the stored partitions, newest first, optionally only for one market's bucket."""
        buckets = self.version.buckets
        names = sorted(self.version.folders, reverse=True)
        if market_id is None or buckets == 1:
            return names
        suffix = f"_{zlib.crc32(str(market_id).encode()) % buckets}"
        return [name for name in names if name.endswith(suffix)]

    def parts_of(self, df: DataFrame) -> set[str]:
        """Return the partitions that the rows of ``df`` belong to."""
        return set(self.measure(df)["parts"])

    def extent(self, condition: Column | bool = True) -> Column:
        """Build an aggregate of the partitions and time range of rows matching ``condition``.

        Its size is bounded by the number of periods and buckets. Observing it on an existing job
        saves a write the extra pass needed to determine which stored rows to read.
        """
        epoch_value = F.lit(0)
        if date_col := self.spec.dated_by:
            epoch_value = F.when(
                F.lit(condition),
                _EPOCH_CONVERTERS[self.spec.types[date_col]][0](date_col),
            )
        return F.struct(
            F.lit(self._layout()).alias("layout"),
            F.collect_set(F.when(F.lit(condition), self._part)).alias("parts"),
            F.min(epoch_value).alias("first"),
            F.max(epoch_value).alias("last"),
        )

    def measure(self, df: DataFrame) -> Row:
        """Compute the ``extent`` of ``df`` in a separate Spark job."""
        return df.agg(self.extent()).first()[0]

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or at least its rows in ``parts``. Empty if never written."""
        if self._is_plain_export():
            return self._conform(self._read_plain_export())
        return self._scan(self._paths(self.version, parts))

    def read_market(self, market_id: int | None) -> DataFrame:
        """Read one market's rows, scanning only its bucket. Read all rows if it is ``None``."""
        return filter_by_market(self.read(self.parts(market_id)), market_id)

    def read_newest(self, count: int) -> DataFrame:
        """Read at least the ``count`` latest rows, with exactly the columns that were written."""
        if self._is_plain_export():
            return self._read_plain_export()
        periods = sorted({part.partition("_")[0] for part in self.parts()})[-count:]
        return self.read(
            [part for part in self.parts() if part.startswith(tuple(periods))]
        )

    def read_day(self, day: date, market_id: int | None = None) -> DataFrame:
        """Read one date's rows, optionally for one market, scanning only matching partitions."""
        period_starts = {
            "day": day,
            "month": day.replace(day=1),
            "year": day.replace(month=1, day=1),
        }
        period = period_starts[self.version.grain].isoformat()
        df = self.read(
            [part for part in self.parts(market_id) if part.startswith(period)]
        )
        return filter_by_market(df, market_id).where(self._day() == F.lit(day))

    def read_extent(self, extent: Row) -> DataFrame:
        """Read the rows within the partitions and time range of ``extent``."""
        df = self.read(extent["parts"])
        date_col = self.spec.dated_by
        if date_col is None:
            return df
        _, from_epoch = _EPOCH_CONVERTERS[self.spec.types[date_col]]
        start, end = (
            from_epoch(F.lit(extent[bound] or 0)) for bound in ("first", "last")
        )
        return df.where(F.col(date_col).between(start, end) | F.col(date_col).isNull())

    def read_written_after(self, number: int) -> DataFrame:
        """Read the rows in folders added since version ``number``."""
        previous_paths = set(self._paths(self._load(number))) if number else set()
        return self._scan(
            [path for path in self._paths(self.version) if path not in previous_paths]
        )

    def create(self, df: DataFrame) -> None:
        """Write the first version. ``df`` must already be deduplicated by key."""
        self.publish(self.draft_first(df))

    def adopt(self) -> None:
        """Import the table if it exists only as a plain export. Every write does this first."""
        if self._is_plain_export():
            self.create(self.read())

    def upsert(self, df: DataFrame, extent: Row | None = None) -> MergeChanges:
        """Upsert ``df`` by key and version, at a cost that scales with the changes.

        A partition is rewritten only if one of its rows is replaced. New keys are appended, and
        rows that change nothing cause no write.
        """
        changes = self.compare(df, extent)
        self.publish(self.draft_merge(changes))
        return changes

    def compare(self, df: DataFrame, extent: Row | None = None) -> MergeChanges:
        """Compute the changes that merging ``df`` would make, in a single pass over it."""
        extent = self._prepare(df, extent)
        value_cols = [
            name
            for name in self.spec.types
            if name not in (*self.spec.keys, *VERSION_COLUMNS)
        ]
        incoming_df = self._conform(df, *{"row_idx"}.intersection(df.columns))
        classified_df = merge.classify_merge_outcomes(
            self.read_extent(extent), incoming_df, self.spec.keys, value_cols
        )
        if not extent["parts"]:
            return MergeChanges(
                classified_df.limit(0), dict.fromkeys(merge.MERGE_OUTCOMES, 0)
            )
        outcome = F.col("outcome")
        part = self._part
        observation = Observation()
        classified_df = classified_df.observe(
            observation,
            F.collect_set(F.when(outcome.isin(*merge.REPLACING_OUTCOMES), part)).alias(
                "replaced"
            ),
            F.collect_set(F.when(outcome == "inserted", part)).alias("extend"),
            *(F.count_if(outcome == name).alias(name) for name in merge.MERGE_OUTCOMES),
        )
        classified_df = checkpoint(classified_df)
        metrics = observation.get
        return MergeChanges(
            classified_df, metrics, metrics.pop("replaced"), metrics.pop("extend")
        )

    def missing(self, df: DataFrame, extent: Row | None = None) -> DataFrame:
        """Return the rows of ``df`` whose keys are not in the table."""
        existing_df = self.read_extent(self._prepare(df, extent))
        return merge.anti_join_on_keys(df, existing_df, self.spec.keys)

    def insert_missing(self, df: DataFrame, extent: Row | None = None) -> None:
        """Append one row per new key, leaving existing rows unchanged."""
        if extent is None and not self.exists():
            self.create(self._conform(df).dropDuplicates(list(self.spec.keys)))
        elif (extent := self._prepare(df, extent))["parts"]:
            new_df = self._conform(self.missing(df, extent)).dropDuplicates(
                list(self.spec.keys)
            )
            fragmented_parts = self._scattered(extent["parts"])
            self.replace(
                fragmented_parts, new_df.unionByName(self.read(fragmented_parts))
            )

    def overwrite_keys(
        self, df: DataFrame, delete_condition: Column | bool = False
    ) -> None:
        """Overwrite stored rows by key. Rows matching ``delete_condition`` act as deletes."""
        if parts := self._prepare(df)["parts"]:
            retained_df = merge.anti_join_on_keys(self.read(parts), df, self.spec.keys)
            self.replace(
                parts,
                retained_df.union(self._conform(df.where(~F.lit(delete_condition)))),
            )

    def replace(
        self, parts: Collection[str], df: DataFrame, source_version: int | None = None
    ) -> None:
        """Commit a version that drops the current rows of ``parts`` and adds ``df``.

        A derived table passes ``source_version`` to record, in the same commit, the last version
        of its source table that it has processed.
        """
        self.publish(self._draft(parts, self._gathered(df), source_version))

    def draft_first(self, df: DataFrame) -> TableVersion:
        """Write the data files for ``create`` and return the uncommitted version."""
        if self.version.number:
            raise FileExistsError(f"{self._folder.path} has been written before")
        return self._draft((), self._gathered(df))

    def draft_merge(self, changes: MergeChanges) -> TableVersion:
        """Write the data files for a merge and return the uncommitted version.

        Both strategies write the same rows and differ only in how replaced rows are removed:
        with a broadcast anti join, which avoids shuffling stored rows, or with a single shuffle.
        """
        if not (changes.replaced or changes.extend):
            return self.version
        parts_to_rewrite = {*changes.replaced, *self._scattered(changes.extend)}
        existing_df = self._with_part(self.read(parts_to_rewrite))
        if sum(map(changes.totals.get, merge.REPLACING_OUTCOMES)) <= broadcast_rows(
            existing_df
        ):
            updates_df = changes.rows.where(
                F.col("outcome").isin(*merge.REPLACING_OUTCOMES)
            )
            retained_df = merge.anti_join_on_keys(
                existing_df, F.broadcast(updates_df), self.spec.keys
            )
            return self._draft(
                parts_to_rewrite, retained_df.union(self._gathered(changes.winners))
            )
        upserts_df = self._with_part(changes.winners)
        return self._draft(
            parts_to_rewrite, merge.merge(existing_df, upserts_df, self._order())
        )

    def publish(self, draft: TableVersion) -> None:
        """Commit ``draft`` as the current version. Do nothing if it contains no changes."""
        if replace(draft, number=self.version.number) == self.version:
            return
        self._folder.publish_text(
            _version_file_path(draft.number), json.dumps(asdict(draft))
        )
        self.version = draft

    def superseded_paths(self) -> list[str]:
        """List data folders that are no longer referenced, for a retention job to expire."""
        written_paths = [
            self._folder / f"data/{name}/{entry}"
            for name in self._folder.list("data")
            if int(name.partition("-")[0]) <= self.version.number
            for entry in self._folder.list(f"data/{name}")
            if entry.startswith("period=")
        ]
        return sorted(set(written_paths) - set(self._paths(self.version)))

    def _draft(
        self,
        replaced_parts: Collection[str],
        clustered_df: DataFrame,
        source_version: int | None = None,
    ) -> TableVersion:
        """Write an uncommitted version. Each task should hold only one or two table partitions."""
        current = self.version
        folder_name = f"{current.number + 1:010d}-{uuid.uuid4().hex[:12]}"
        sorted_df = clustered_df.sortWithinPartitions(*self._order())
        sorted_df.write.partitionBy("period").parquet(
            self._folder / f"data/{folder_name}"
        )

        folders = {
            part: current.folders[part]
            for part in sorted(current.folders.keys() - replaced_parts)
        }
        for entry in self._folder.list(f"data/{folder_name}"):
            if entry.startswith("period="):
                part = entry.removeprefix("period=")
                folders[part] = [*folders.get(part, ()), folder_name]
        new_source_version = (
            current.source_version if source_version is None else source_version
        )
        return TableVersion(
            current.number + 1,
            current.grain,
            current.buckets,
            folders,
            new_source_version,
        )

    def _prepare(self, df: DataFrame, extent: Row | None = None) -> Row:
        """Import any plain export and return the extent of ``df``, computing it if needed."""
        if extent and extent["layout"] == self._layout():
            self.adopt()
            return extent
        return run_concurrently(self.spark, lambda: self.measure(df), self.adopt)[0]

    def _scattered(self, parts: Collection[str]) -> list[str]:
        folders = self.version.folders
        return [
            part for part in parts if len(folders.get(part, ())) >= MAX_FOLDERS_PER_PART
        ]

    def _is_plain_export(self) -> bool:
        return not self.version.number and self._exports.exists(
            f"{self.spec.name}.parquet"
        )

    def _read_plain_export(self) -> DataFrame:
        return read_table(self.spark, self._exports.path, self.spec.name)

    def _load(self, number: int) -> TableVersion:
        return TableVersion(
            **json.loads(self._folder.read_text(_version_file_path(number)))
        )

    def _paths(
        self, version: TableVersion, parts: Collection[str] | None = None
    ) -> list[str]:
        return [
            self._folder / f"data/{name}/period={part}"
            for part in sorted(
                version.folders if parts is None else version.folders.keys() & parts
            )
            for name in version.folders[part]
        ]

    def _scan(self, paths: list[str]) -> DataFrame:
        if paths:
            return self.spark.read.schema(self.spec.schema).parquet(*paths)
        return empty_table(self.spark, self.spec.schema)

    def _conform(self, df: DataFrame, *kept: str) -> DataFrame:
        transform = _PRE_WRITE_TRANSFORMS.get(self.spec)
        return (transform(df) if transform else df).selectExpr(*self.spec.types, *kept)

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by partition. Spark splits large partitions and coalesces small ones."""
        return self._with_part(self._conform(df)).hint("rebalance", "period")

    def _order(self) -> list[str]:
        """Return the sort columns, dates first so filters can skip row groups in a partition."""
        return list(
            dict.fromkeys(filter(None, ("period", self.spec.dated_by, *self.spec.keys)))
        )

    def _with_part(self, df: DataFrame) -> DataFrame:
        return df.withColumn("period", self._part)

    def _layout(self) -> str:
        return f"{self.version.grain} in {self.version.buckets}"

    def _day(self) -> Column:
        date_col = self.spec.dated_by
        return (
            F.col(date_col)
            if self.spec.types[date_col] == "date"
            else local_day(date_col)
        )

    @cached_property
    def _part(self) -> Column:
        if self.spec.dated_by is None:
            return F.lit("all")
        grain = self.version.grain
        buckets = self.version.buckets
        period_start = self._day() if grain == "day" else F.trunc(self._day(), grain)
        period = F.coalesce(period_start.cast("string"), F.lit(_UNDATED_PERIOD))
        if buckets == 1:
            return period
        return F.concat(
            period, F.expr(f"'_' || coalesce(crc32(string(market_id)) % {buckets}, 0)")
        )
