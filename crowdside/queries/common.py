"""Scratch store helpers and SQL fragments shared by the predefined queries."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from crowdside.plans.maintenance import copy_tables
from crowdside.schemas import POSITIONS, TableSpec
from crowdside.sources.folder import Folder
from crowdside.sources.scratch import scratch_path
from crowdside.sources.store import Store, choose_partitioning

# Fixed timestamp for generated reports: 15:30 in the market's time zone.
REPORT_TIMESTAMP = datetime(2024, 1, 22, 7, 30, tzinfo=timezone.utc)


def create_scratch_store(
    spark: SparkSession, sf_dir: str, *tables_to_copy: TableSpec
) -> Store:
    """Create a scratch store partitioned for the source size and copy in ``tables_to_copy``."""
    source = Folder(spark, sf_dir)
    positions_file = f"{POSITIONS.name}.parquet"
    n_bytes = source.size(positions_file) if source.exists(positions_file) else 0
    store = Store(spark, scratch_path(spark, "store"), *choose_partitioning(n_bytes))
    if tables_to_copy:
        copy_tables(Store(spark, sf_dir), store, *tables_to_copy)
    return store


def create_copy_on_write_store(spark: SparkSession, source_dir: str) -> Store:
    """Create a scratch store that copies each table from ``source_dir`` only on first write."""
    return replace(create_scratch_store(spark, source_dir), exports=source_dir)


NETS_SQL = "prop_net, itf_net, foreign_net"
RETAIL_NET_SQL = "-(prop_net + itf_net + foreign_net)"
FIGURES_SQL = """
    put_volume, call_volume, if(isnan(pc_volume_ratio), NULL, pc_volume_ratio) AS pc_volume_ratio,
    put_oi, call_oi, if(isnan(pc_oi_ratio), NULL, pc_oi_ratio) AS pc_oi_ratio"""
WHITESPACE_SQL = r"[\t-\r\x{85}\p{Z}]"

RETAIL_SERIES_SQL = f"""
SELECT market_id, product, report_date, {NETS_SQL}, {RETAIL_NET_SQL} AS retail_net
FROM positions WHERE {RETAIL_NET_SQL} IS NOT NULL"""

COMBINED_POSITIONS_SQL = """
SELECT *, true AS is_stored FROM positions
UNION ALL BY NAME SELECT *, false AS is_stored FROM position_updates"""

COMBINED_RATIOS_SQL = """
SELECT *, true AS is_stored FROM ratios
UNION ALL BY NAME SELECT *, false AS is_stored FROM ratio_updates"""

# Report columns. Expects the table aliases ``m`` (mini), ``i`` (micro) and ``r`` (ratios).
REPORT_COLUMNS_SQL = """
    m.report_date, i.report_date AS imtx_date, r.report_date AS ratio_date,
    if(isnan(r.pc_oi_ratio), NULL, r.pc_oi_ratio) AS pc_oi_ratio,
    -(m.prop_net + m.itf_net + m.foreign_net) AS mtx_retail_net,
    -(i.prop_net + i.itf_net + i.foreign_net) AS imtx_retail_net,
    m.prop_net, m.itf_net, m.foreign_net, m.prop_net + m.itf_net + m.foreign_net AS inst_net"""

TEXT_MESSAGES_SQL = f"""
SELECT DISTINCT event_id, market_id, user_id, sent_at,
    regexp_replace(message.body, '^{WHITESPACE_SQL}+|{WHITESPACE_SQL}+$', '', 'g') AS said,
    translate(said, 'ADEOPRTY', 'adeoprty') IN ('/today', '/report', '/籌碼') AS is_request
FROM chat_events WHERE message.kind = 'text' AND message.body IS NOT NULL"""
