"""Export reports and snapshots as UTF-8 JSON Lines. Existing folders are never overwritten."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_POSITION_STRUCT = (
    "struct<date: date, product: string, "
    "prop_net: bigint, itf_net: bigint, foreign_net: bigint, retail_net: bigint>"
)
_RATIO_STRUCT = (
    "struct<date: date, put_volume: bigint, call_volume: bigint, pc_volume_ratio: double, "
    "put_oi: bigint, call_oi: bigint, pc_oi_ratio: double>"
)
SNAPSHOT_SCHEMA = f"struct<mtx: {_POSITION_STRUCT}, imtx: {_POSITION_STRUCT}, pc_ratio: {_RATIO_STRUCT}>"


def write_reports(reports: DataFrame, folder: str) -> DataFrame:
    """Write one JSON line per report, keeping null fields, and return the output read back."""
    reports.write.json(str(folder), encoding="UTF-8", ignoreNullFields=False)
    return reports.sparkSession.read.json(
        str(folder), schema=reports.schema, mode="FAILFAST"
    )


def write_snapshots(snapshots: DataFrame, folder: str) -> None:
    """Write each ``snapshot_json`` as a line ``{"market_id":...,"snapshot":{...}}``."""
    line = F.format_string(
        '{"market_id":%d,"snapshot":%s}', "market_id", "snapshot_json"
    )
    snapshots.select(line).write.text(str(folder))


def read_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Read exported snapshots back as typed records for building reports and exports."""
    json_df = spark.read.json(
        str(folder), f"market_id bigint, snapshot {SNAPSHOT_SCHEMA}", mode="FAILFAST"
    )
    snapshots = json_df.select("market_id", "snapshot.*")
    return snapshots.withColumns(
        {
            name: F.col(name)
            .withField("report_date", F.col(name)["date"])
            .dropFields("date")
            for name in snapshots.columns[1:]
        }
    )
