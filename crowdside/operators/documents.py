"""Helpers shared by both feeds to deduplicate documents and accept or reject each as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOWNLOAD_KEY = ("payload_id", "market_id", "fetched_at")
POSITIONS_FEED = "positions"
RATIOS_FEED = "ratios"


def deduplicate_downloads(documents: DataFrame) -> DataFrame:
    """Return one row per download. Map-side deduplication keeps heavy duplication cheap."""
    return documents.dropDuplicates(["payload_id"])


def accepted(validated_documents: DataFrame) -> DataFrame:
    """Return the documents that have no rejection reason."""
    return validated_documents.where(F.col("reason").isNull())


def refused(validated_documents: DataFrame, feed: str) -> DataFrame:
    """Return the rejected documents with their body and reason, tagged with ``feed``."""
    return validated_documents.where(F.col("reason").isNotNull()).withColumn(
        "feed", F.lit(feed)
    )
