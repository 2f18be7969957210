"""Read a market's latest rows without scanning its full history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdside.operators.lookups import filter_by_market
from crowdside.sources.table import Table


def read_recent(
    table: Table, market_id: int | None, *predicates: Column, count: int = 1
) -> DataFrame:
    """Return a superset of the market's latest ``count`` rows matching each of ``predicates``.

    With no predicates, all rows match. The partitions of the market's bucket are scanned newest
    first, in batches that double in size, until every predicate has enough matches. An active
    market therefore reads one partition, and an inactive one at most twice the number of periods
    since its last row, in a logarithmic number of jobs. The whole bucket is scanned only if a
    predicate has too few matches overall. No partitions are pruned when ``market_id`` is None or
    the table is a plain Parquet export.
    """
    partitions = table.parts(market_id)
    predicates = predicates or (F.lit(True),)
    if market_id is None:
        return table.read()
    selected_partitions, n_scanned, remaining = [], 0, [count] * len(predicates)
    while any(remaining) and n_scanned < len(partitions):
        batch = partitions[n_scanned : 2 * n_scanned + 1]
        n_scanned += len(batch)
        if n_scanned == len(partitions):
            selected_partitions += batch
            break
        match_counts = (
            filter_by_market(table.read(batch), market_id)
            .agg(*map(F.count_if, predicates))
            .first()
        )
        new_remaining = [
            max(0, n_needed - n_matched)
            for n_needed, n_matched in zip(remaining, match_counts)
        ]
        if new_remaining != remaining:
            selected_partitions, remaining = selected_partitions + batch, new_remaining
    return filter_by_market(table.read(selected_partitions), market_id)
