"""Store maintenance jobs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdside.operators.audits import compare_with_archive
from crowdside.plans.parallel import run_concurrently
from crowdside.schemas import POSITIONS, RAW_PAGES, VERSION_COLUMNS, TableSpec
from crowdside.sources.inputs import repartition_for_parsing
from crowdside.sources.scratch import checkpoint
from crowdside.sources.store import Store


def copy_tables(source: Store, target: Store, *tables: TableSpec) -> None:
    """Copy tables to a store that lacks them, for a trial run or a different partition grain."""

    def copy_table(table: TableSpec) -> None:
        target.table(table).create(source.read(table))

    run_concurrently(target.spark, *(partial(copy_table, table) for table in tables))


def check_against_archive(
    store: Store, products: DataFrame, shifts: DataFrame | None = None
) -> DataFrame:
    """Re-parse the archived pages and return their discrepancies with the stored positions."""
    pages = repartition_for_parsing(store.read(RAW_PAGES))
    return compare_with_archive(pages, store.read(POSITIONS), products, shifts)


def repair_positions(
    store: Store, products: DataFrame, shifts: DataFrame | None = None
) -> DataFrame:
    """Restore rows that a load archived but never merged, and return all discrepancies.

    Missing and outdated rows are upserted. Conflicts, where the stored row is at least as recent
    as the page, are left for manual review.
    """
    discrepancies = checkpoint(check_against_archive(store, products, shifts))
    store.upsert_positions(discrepancies.where(F.col("finding") != "conflict"))
    return discrepancies.drop(*VERSION_COLUMNS)
