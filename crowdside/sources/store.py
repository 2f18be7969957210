"""Storage layer for the keyed tables and the page archive under one root folder."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from crowdside.schemas import (
    POSITIONS,
    RATIOS,
    RAW_PAGES,
    QUARANTINED_PAGES,
    QUARANTINED_PAYLOADS,
    STORED_TABLE_SPECS,
    TableSpec,
)
from crowdside.sources.archive import PageArchive
from crowdside.sources.table import MergeChanges, Table

GRAINS = ("day", "month", "year")

_PERIODS_PER_YEAR = {"year": 1, "month": 12, "day": 250}
_PART_BYTES = 256 << 20
_FEWEST_BUCKETS = 4
_BUCKETS_BEFORE_FINER_GRAIN = 32


def choose_partitioning(yearly_bytes: int) -> tuple[str, int]:
    """Choose a date grain and bucket count that give partitions of about one file each."""
    for grain, n_periods in _PERIODS_PER_YEAR.items():
        n_buckets = max(
            _FEWEST_BUCKETS, math.ceil(yearly_bytes / n_periods / _PART_BYTES)
        )
        if n_buckets <= _BUCKETS_BEFORE_FINER_GRAIN:
            break
    return grain, n_buckets


@dataclass(frozen=True)
class Store:
    """Provides access to the tables under one root folder.

    New tables are partitioned by date at the given ``grain``. Positions, ratios and archive entries
    are also hash-partitioned by market into ``buckets``. A correction rewrites, and a lookup of an
    active market reads, one bucket of one period; ``choose_partitioning`` derives both settings
    from the data volume. A table keeps the partitioning it was first written with.

    A table that exists only as a plain ``<name>.parquet`` in ``exports`` (the root by default) is
    read from there and imported on its first write. Each write method accepts the precomputed
    ``extent`` of its rows, if known.
    """

    spark: SparkSession
    root: str
    grain: str = "month"
    buckets: int = 8
    exports: str | None = None

    def __post_init__(self) -> None:
        if self.grain not in GRAINS:
            raise ValueError(
                f"grain must be one of {', '.join(GRAINS)}, not {self.grain!r}"
            )
        if self.buckets < 1:
            raise ValueError(f"buckets must be at least 1, not {self.buckets}")

    def table(self, table: str | TableSpec) -> Table | PageArchive:
        """Open the current version of a table by name or spec."""
        if isinstance(table, str):
            if table not in STORED_TABLE_SPECS:
                raise ValueError(
                    f"unknown table {table!r}; the store has {', '.join(STORED_TABLE_SPECS)}"
                )
            table = STORED_TABLE_SPECS[table]
        return PageArchive(self._open) if table == RAW_PAGES else self._open(table)

    def read(self, table: str | TableSpec, market_id: int | None = None) -> DataFrame:
        """Read a table's current rows, optionally filtered to one market."""
        return self.table(table).read_market(market_id)

    def upsert_positions(
        self, df: DataFrame, extent: Row | None = None
    ) -> MergeChanges:
        """Upsert positions by market, product and date, deriving the retail net position."""
        return self.table(POSITIONS).upsert(df, extent)

    def upsert_ratios(self, df: DataFrame, extent: Row | None = None) -> MergeChanges:
        """Upsert ratios by market and date, keeping the last row per date within a download."""
        return self.table(RATIOS).upsert(df, extent)

    def upsert_raw_pages(
        self, df: DataFrame, extent: Row | None = None
    ) -> MergeChanges:
        """Upsert raw pages into the archive by market and report date."""
        return self.table(RAW_PAGES).upsert(df, extent)

    def add_refused_pages(
        self, rejected_df: DataFrame, extent: Row | None = None
    ) -> None:
        """Quarantine rejected position pages. Idempotent across redeliveries and reloads."""
        self.table(QUARANTINED_PAGES).insert_missing(rejected_df, extent)

    def add_refused_payloads(
        self, rejected_df: DataFrame, extent: Row | None = None
    ) -> None:
        """Quarantine rejected ratio downloads. Idempotent across redeliveries and reloads."""
        self.table(QUARANTINED_PAYLOADS).insert_missing(rejected_df, extent)

    def _open(self, spec: TableSpec) -> Table:
        grain = GRAINS[max(0, GRAINS.index(self.grain) - spec.is_bulky)]
        n_buckets = self.buckets if spec.by_market else 1
        return Table(self.spark, self.root, spec, grain, n_buckets, self.exports)
