"""Content-addressed page archive that deduplicates pages by the SHA-256 digest of their HTML.

The archive has two tables. *Entries* maps each market and report date to its current page and is
upserted by version like any other narrow table. *Contents* holds the HTML and is append-only. As a
result, a merge reads no stored HTML, a re-downloaded page writes none, and superseded pages are
retained. Contents are committed before the entries that reference them, so an interrupted write
never leaves a dangling reference.

Each page contains its report date, so identical pages have the same date. Contents are therefore
partitioned by date, and a digest lookup only scans that date.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from crowdside.operators.lookups import lookup_raw_page
from crowdside.operators.merge import newest, anti_join_on_keys
from crowdside.operators.skew import broadcast_rows, join_salted
from crowdside.plans.parallel import run_concurrently
from crowdside.schemas import PAGE_CONTENTS, PAGE_ENTRIES, RAW_PAGES, TableSpec
from crowdside.sources.recent import read_recent
from crowdside.sources.table import MergeChanges, Table, TableVersion


def with_digest(pages: DataFrame, column: str = "html_content") -> DataFrame:
    """Add a ``digest`` column if it is missing. Null content gets an empty digest."""
    if "digest" in pages.columns:
        return pages
    return pages.withColumn("digest", _digest(column))


class PageArchive:
    """Reads and writes ``RAW_PAGES`` rows. Reads see the snapshot at open time plus own writes.

    If the archive exists only as a single denormalized table of full pages, reads fall back to
    that table and the first write migrates it.
    """

    spec = RAW_PAGES

    def __init__(self, open_table: Callable[[TableSpec], Table]):
        # Open entries first so that the contents snapshot is at least as recent.
        self.entries = open_table(PAGE_ENTRIES)
        self.contents = open_table(PAGE_CONTENTS)
        self._whole = None if self.entries.exists() else open_table(RAW_PAGES)

    def read(self) -> DataFrame:
        """Return the current page for each market and report date."""
        return self.read_market(None)

    def read_market(self, market_id: int | None) -> DataFrame:
        """Return the current pages for one market, or for all markets if ``market_id`` is None."""
        return self._pages(lambda table: table.read_market(market_id))

    def read_day(self, day: date, market_id: int | None = None) -> DataFrame:
        """Return the current pages for one report date, optionally filtered by market."""
        return self._pages(lambda table: table.read_day(day, market_id))

    def read_newest(self, count: int) -> DataFrame:
        """Return at least the ``count`` most recent pages."""
        return self._pages(lambda table: table.read_newest(count))

    def read_latest(self, market_id: int | None = None) -> DataFrame:
        """Return the latest page for each market, or only for ``market_id`` if given."""
        if self._whole:
            return lookup_raw_page(self._whole.read(), market_id=market_id)
        entries = read_recent(self.entries, market_id)
        return self._with_texts(newest(entries, ["market_id"], "report_date"))

    def read_replaced(self) -> DataFrame:
        """Return contents that no entry references anymore, for tracing corrected values."""
        referenced_keys = self.entries.read().select(*PAGE_CONTENTS.keys).distinct()
        return anti_join_on_keys(
            self.contents.read(), referenced_keys, PAGE_CONTENTS.keys
        )

    def verify(self) -> DataFrame:
        """Return content keys that fail integrity checks, with ``fault`` and ``n_entries``.

        The fault is ``missing`` if the key appears only in entries, ``altered`` if the HTML no
        longer matches its stored digest, and ``repeated`` if it is stored more than once.
        ``n_entries`` counts the entries that reference the key. HTML is hashed in the task that
        reads it, so it is never shuffled. The result is empty for a valid archive.
        """
        keys = PAGE_CONTENTS.keys
        is_intact = (
            F.col("digest").eqNullSafe(_digest("html_content")).alias("is_intact")
        )
        digest_checks = self.contents.read().select(*keys, is_intact)
        fault = (
            F.when(F.count("is_intact") == 0, "missing")
            .when(~F.every("is_intact"), "altered")
            .when(F.count("is_intact") > 1, "repeated")
        )
        return (
            digest_checks.unionByName(
                self.entries.read().select(*keys), allowMissingColumns=True
            )
            .groupBy(*keys)
            .agg(
                fault.alias("fault"),
                F.count_if(F.isnull("is_intact")).alias("n_entries"),
            )
            .where(F.col("fault").isNotNull())
        )

    def extent(self, where: Column | bool = True) -> Column:
        """Return a struct of ``Table.extent`` for the entries and contents tables."""
        tables = {"entries": self.entries, "contents": self.contents}
        return F.struct(
            *(table.extent(where).alias(name) for name, table in tables.items())
        )

    def create(self, pages: DataFrame) -> None:
        """Write the initial version. ``pages`` must already be deduplicated by key."""
        pages = with_digest(pages)
        self._write(lambda: self.entries.draft_first(pages), pages)

    def adopt(self) -> None:
        """Migrate the denormalized table if it is the only copy. Called before every upsert."""
        if self._whole and self._whole.exists():
            self.create(self._whole.read())

    def upsert(self, pages: DataFrame, extent: Row | None = None) -> MergeChanges:
        """Upsert ``pages`` by market and report date, writing only new HTML of upserted rows."""
        self.adopt()
        pages, (entries_extent, contents_extent) = with_digest(pages), extent or (
            None,
            None,
        )
        changes = self.entries.compare(pages, entries_extent)
        if n_upserts := sum(changes.totals.values()) - changes.totals["outdated"]:
            upsert_keys = _with_content_key(changes.winners).select("address")
            if n_upserts <= broadcast_rows(pages):
                contents = _with_content_key(pages).join(
                    F.broadcast(upsert_keys), "address", "left_semi"
                )
            else:
                deduped_pages = _with_content_key(pages).dropDuplicates(["address"])
                contents = deduped_pages.join(
                    upsert_keys.distinct(), "address", "left_semi"
                )
            self._write(
                lambda: self.entries.draft_merge(changes), contents, contents_extent
            )
        return changes

    def superseded_paths(self) -> list[str]:
        """List folders that neither table references. All their pages are also stored elsewhere."""
        return self.entries.superseded_paths() + self.contents.superseded_paths()

    def _write(
        self,
        stage_entries: Callable[[], TableVersion],
        contents: DataFrame,
        extent: Row | None = None,
    ) -> None:
        staged_version, _ = run_concurrently(
            self.entries.spark,
            stage_entries,
            lambda: self.contents.insert_missing(contents, extent),
        )
        self.entries.publish(staged_version)
        self._whole = None

    def _pages(self, read_fn: Callable[[Table], DataFrame]) -> DataFrame:
        return (
            read_fn(self._whole)
            if self._whole
            else self._with_texts(read_fn(self.entries))
        )

    def _with_texts(self, entries: DataFrame) -> DataFrame:
        """Join entries to their HTML, pruning contents to the entries' date and digest ranges.

        Small sets of entries are broadcast to avoid shuffling the HTML.
        """
        agg_exprs = (
            self.contents.extent(),
            F.count("*"),
            F.min("digest"),
            F.max("digest"),
        )
        extent, n_entries, min_digest, max_digest = entries.agg(*agg_exprs).first()
        contents = self.contents.read_extent(extent).where(
            F.col("digest").between(min_digest, max_digest)
        )
        contents = _with_content_key(contents).drop(*PAGE_CONTENTS.keys)
        entries = _with_content_key(entries)
        if n_entries <= broadcast_rows(entries):
            pages = contents.join(F.broadcast(entries), "address")
        else:
            pages = join_salted(entries, contents.hint("merge"), ["address"])
        return pages.select(*RAW_PAGES.types)


def _digest(column: str) -> Column:
    return F.coalesce(F.sha2(column, 256), F.lit(""))


def _with_content_key(df: DataFrame) -> DataFrame:
    """Add ``address``, a single non-null join key built from the contents table's key columns."""
    return df.withColumn("address", F.concat_ws("/", *PAGE_CONTENTS.keys))
