"""Execute admin reload requests from the chat and build their replies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdside.operators.chat import REPLY_TEXTS
from crowdside.operators.position_pages import (
    to_archive_rows,
    validate_pages,
    position_rows,
)
from crowdside.plans.parallel import run_concurrently
from crowdside.schemas import FAILED_RELOADS, POSITION_KEY, POSITIONS, VERSION_COLUMNS
from crowdside.sources.scratch import checkpoint, staged
from crowdside.sources.store import Store

RELOADED = "reloaded"
DOWNLOAD_FAILED = "download_failed"

# Reply template for a failed reload, followed by the messages for each failure cause.
FAILURE_TEMPLATE = "抓取失敗：%s"
DOWNLOAD_ERROR_TEMPLATE = "下載失敗: %s"
NO_RESPONSE_TEXT = "no response"
PARSE_ERROR_TEMPLATE = "解析失敗: %s"
NO_DATE_TEXT = "找不到日期"
NO_PRODUCTS_TEXT = "未取得任何商品資料"


def execute_reloads(
    routed_messages: DataFrame,
    downloads: DataFrame,
    store: Store,
    products: DataFrame,
    shifts: DataFrame | None = None,
) -> DataFrame:
    """Ingest the first download of each authorised reload, even on weekends, and build its reply.

    ``routed_messages`` is the routed chat log. A request whose download or page validation fails
    is quarantined with no other side effects. ``rows_kept`` counts the page's rows that have not
    been superseded by a newer download. The operation is idempotent: a rerun completes an
    interrupted run and returns the same replies.
    """
    status = F.col("http_status")
    download_error = F.when(status.isNull() | status.between(400, 599), DOWNLOAD_FAILED)
    requests = (
        validate_pages(
            _with_first_download(routed_messages, downloads),
            products,
            force=True,
            shifts=shifts,
        )
        .withColumn("reason", F.coalesce(download_error, "reason"))
        .withColumn("outcome", F.coalesce("reason", F.lit(RELOADED)))
    )
    with staged(requests) as validated:
        updates = position_rows(validated)
        is_reloaded = F.col("outcome") == RELOADED
        run_concurrently(
            store.spark,
            lambda: store.upsert_raw_pages(to_archive_rows(validated)),
            lambda: store.upsert_positions(updates),
            lambda: store.table(FAILED_RELOADS).insert_missing(
                validated.where(~is_reloaded)
            ),
        )
        positions_table = store.table(POSITIONS)
        stored = positions_table.read(positions_table.parts_of(updates))
        parsed = validated.where(is_reloaded).withColumn(
            "product", F.explode("records.product")
        )
        current_rows = parsed.join(
            stored, [*POSITION_KEY, *VERSION_COLUMNS], "left_semi"
        )
        rows_parsed = F.when(is_reloaded, F.size("records")).otherwise(0).cast("long")
        return checkpoint(
            validated.join(
                current_rows.groupBy("event_id").count(), "event_id", "left"
            ).select(
                "event_id",
                "market_id",
                "payload_id",
                "outcome",
                _reply_text().alias("reply_text"),
                F.when(is_reloaded, F.col("report_date")).alias("report_date"),
                rows_parsed.alias("rows_parsed"),
                F.coalesce("count", F.lit(0)).alias("rows_kept"),
            )
        )


def _with_first_download(routed_messages: DataFrame, downloads: DataFrame) -> DataFrame:
    requests = routed_messages.where(F.col("reply_kind") == "reload")
    first_download = F.min_by(
        F.struct(*VERSION_COLUMNS, "http_status", "body"), F.struct(*VERSION_COLUMNS)
    ).alias("first")
    joined = requests.join(
        downloads.groupBy("event_id").agg(first_download), "event_id", "left"
    )
    return joined.select("event_id", "market_id", "sent_at", "first.*")


def _reply_text() -> Column:
    outcome = F.col("outcome")
    status = F.coalesce(F.col("http_status").cast("string"), F.lit(NO_RESPONSE_TEXT))
    cause = (
        F.when(
            outcome == DOWNLOAD_FAILED, F.format_string(DOWNLOAD_ERROR_TEMPLATE, status)
        )
        .when(outcome == "no_products", NO_PRODUCTS_TEXT)
        .when(outcome == "no_report_date", PARSE_ERROR_TEMPLATE % NO_DATE_TEXT)
        .otherwise(F.format_string(PARSE_ERROR_TEMPLATE, outcome))
    )
    failure_text = F.format_string(FAILURE_TEMPLATE, cause)
    return F.when(outcome == RELOADED, REPLY_TEXTS["reload"]).otherwise(failure_text)
