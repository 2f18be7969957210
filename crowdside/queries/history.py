"""Queries for version history, restatements and point-in-time snapshots."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from crowdside.operators import history
from crowdside.queries.common import (
    FIGURES_SQL,
    NETS_SQL,
    COMBINED_POSITIONS_SQL,
    COMBINED_RATIOS_SQL,
    RETAIL_NET_SQL,
)
from crowdside.sources.inputs import read_table


def position_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each version of the pending positions with its validity interval (SCD Type 2)."""
    return history.position_version_history(
        read_table(spark, sf_dir, "position_updates")
    )


POSITION_VERSIONS_SQL = f"""
WITH fetches AS (
    SELECT * FROM position_updates QUALIFY row_number() OVER (
        PARTITION BY market_id, product, report_date, fetched_at ORDER BY payload_id DESC) = 1),
marked AS (
    SELECT *, [{NETS_SQL}] IS DISTINCT FROM lag([{NETS_SQL}]) OVER (
        PARTITION BY market_id, product, report_date ORDER BY fetched_at) AS is_change
    FROM fetches),
numbered AS (
    SELECT *, (count(*) FILTER (is_change) OVER (
        PARTITION BY market_id, product, report_date ORDER BY fetched_at))::INT AS version_no
    FROM marked)
SELECT market_id, product, report_date, version_no, {NETS_SQL}, {RETAIL_NET_SQL} AS retail_net,
    min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (
        PARTITION BY market_id, product, report_date ORDER BY version_no) AS valid_to,
    arg_min(payload_id, fetched_at) AS payload_id, count(*) AS n_fetches
FROM numbered GROUP BY market_id, product, report_date, version_no, {NETS_SQL}"""


def ratio_restatements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each figure restated by a later ratio download, with its old and new values."""
    return history.ratio_restatements(
        read_table(spark, sf_dir, "ratios"), read_table(spark, sf_dir, "ratio_updates")
    )


RATIO_RESTATEMENTS_SQL = f"""
WITH versions AS (
    SELECT market_id, report_date, fetched_at, payload_id, {FIGURES_SQL}
    FROM ({COMBINED_RATIOS_SQL})
    QUALIFY row_number() OVER (PARTITION BY market_id, report_date, fetched_at, payload_id
        ORDER BY is_stored DESC, row_idx DESC) = 1)
SELECT market_id, report_date, fetched_at, payload_id, figure,
    lag(new_value) OVER in_order AS old_value, new_value,
    lag(payload_id) OVER in_order AS previous_payload_id
FROM versions UNPIVOT INCLUDE NULLS (new_value FOR figure IN
    (put_volume, call_volume, pc_volume_ratio, put_oi, call_oi, pc_oi_ratio))
WINDOW in_order AS (PARTITION BY market_id, report_date, figure ORDER BY fetched_at, payload_id)
QUALIFY previous_payload_id IS NOT NULL AND old_value IS DISTINCT FROM new_value"""


def positions_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return positions as of 2024-03-01, with their final retail net and a restatement flag."""
    return history.positions_as_of(
        read_table(spark, sf_dir, "positions"),
        read_table(spark, sf_dir, "position_updates"),
        datetime(2024, 3, 1, tzinfo=timezone.utc),
    )


POSITIONS_AS_OF_SQL = f"""
WITH ranked AS (
    SELECT *, {RETAIL_NET_SQL} AS retail_net, [{NETS_SQL}] AS nets,
        row_number() OVER (PARTITION BY market_id, product, report_date
            ORDER BY fetched_at DESC, payload_id DESC, is_stored DESC) AS place
    FROM ({COMBINED_POSITIONS_SQL})),
known AS (
    SELECT * FROM ranked WHERE epoch_us(fetched_at) <= epoch_us(TIMESTAMP '2024-03-01')
    QUALIFY place = min(place) OVER (PARTITION BY market_id, product, report_date))
SELECT market_id, product, report_date, k.prop_net, k.itf_net, k.foreign_net, k.retail_net,
    k.fetched_at, k.payload_id, f.retail_net AS final_retail_net,
    k.nets IS DISTINCT FROM f.nets AS restated
FROM known k JOIN (FROM ranked WHERE place = 1) f USING (market_id, product, report_date)"""
