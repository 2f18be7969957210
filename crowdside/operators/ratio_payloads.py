"""Parse downloaded put/call tables (delimited or HTML) into rows of a date and six metrics.

As with position pages, each step keeps one row per download, so both formats are parsed in one
scan and validated without a shuffle. Ratios are used as published and never recomputed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdside.functions.binding import cached_expression, let, with_non_inlined_column
from crowdside.functions.clock import MARKET_ZONE, local_day, parse_date
from crowdside.functions.numbers import is_missing, strict_count, strict_decimal
from crowdside.functions.text import WHITESPACE_PATTERN, strip
from crowdside.operators.documents import DOWNLOAD_KEY, accepted, deduplicate_downloads
from crowdside.operators.html_grids import Grid, select_from_grids, parse_html_grids
from crowdside.schemas import FIGURE_COLUMNS, PUBLISHED_RATIO_COLUMNS

# The number of characters inspected for format detection, the date pattern that marks the first
# data row, and the header of the date column.
PROBE_LENGTH = 4096
DATE_PATTERN = r"20[0-9]{2}/[0-9]{1,2}/[0-9]{1,2}"
DATE_HEADING = "日期"

TEXT_COLUMNS = tuple(f"{name}_text" for name in ("date", *FIGURE_COLUMNS))
TABLE_WIDTH = len(TEXT_COLUMNS)


def with_payload_format(payloads: DataFrame) -> DataFrame:
    """Add ``payload_format``: ``html`` or ``csv``.

    A body is HTML if, after leading whitespace, it starts with a tag or contains ``<table`` within
    ``PROBE_LENGTH`` characters.
    """
    max_offset = PROBE_LENGTH - len("<table")
    is_html = F.col("body").rlike(
        rf"\A{WHITESPACE_PATTERN}*+(?:<|(?s:.{{0,{max_offset}}}?)<(?i:table))"
    )
    return with_non_inlined_column(
        payloads, "payload_format", F.when(is_html, "html").otherwise("csv")
    )


def with_delimited_rows(payloads: DataFrame) -> DataFrame:
    """Add ``delimited``: the fields of each data line of a ``csv`` payload, or an ``error``.

    Data runs from the first line that starts with a date to the end, footers included. That
    line also determines whether the delimiter is a comma or whitespace.
    """
    delimited = F.when(F.col("payload_format") == "csv", _parse_delimited())
    return with_non_inlined_column(payloads, "delimited", delimited)


@cached_expression
def _parse_delimited() -> Column:
    def skip_header_lines(lines: Column) -> Column:
        starts_with_date = F.transform(
            lines,
            lambda line: line.rlike(rf"\A{DATE_PATTERN}(?:[,{WHITESPACE_PATTERN}]|\z)"),
        )
        start_pos = F.array_position(F.array_append(starts_with_date, True), True).cast(
            "int"
        )
        return F.slice(lines, start_pos, F.size(lines))

    def split_fields(lines: Column) -> Column:
        comma_rows = F.when(
            F.get(lines, 0).contains(","), F.transform(lines, _split_on_commas)
        )
        return comma_rows.otherwise(F.transform(lines, _split_on_whitespace))

    def pad_row(row: Column) -> Column:
        return F.concat(row, F.array_repeat(F.lit(""), TABLE_WIDTH - F.size(row)))

    def validate_rows(rows: Column) -> Column:
        has_bad_width = (F.size(F.get(rows, 0)) != TABLE_WIDTH) | F.exists(
            rows, lambda row: F.size(row) > TABLE_WIDTH
        )
        error = F.when(F.size(rows) == 0, "no_date_row").when(
            has_bad_width, "bad_width"
        )
        table = F.when(error.isNull(), F.transform(rows, pad_row))
        return F.struct(table.alias("rows"), error.alias("error"))

    text = F.regexp_replace(F.coalesce("body", F.lit("")), r"\A\x{FEFF}+", "")
    lines = F.array_remove(F.transform(F.split(text, r"\R"), strip), "")
    return let(let(let(lines, skip_header_lines), split_fields), validate_rows)


def _split_on_whitespace(line: Column) -> Column:
    return F.regexp_extract_all(line, F.lit(f"([^{WHITESPACE_PATTERN}]+)"))


def _split_on_commas(line: Column) -> Column:
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(r',((?:[^,"]+|"[^"]*"?)*+)')
    )
    unquoted_fields = F.transform(
        raw_fields, lambda field: F.replace(field, F.lit('"'))
    )
    fields = F.when(line.contains('"'), unquoted_fields).otherwise(F.split(line, ","))
    return F.when(line.rlike(WHITESPACE_PATTERN), F.transform(fields, strip)).otherwise(
        fields
    )


def with_html_grids(payloads: DataFrame) -> DataFrame:
    """Add ``grids``: every table of an ``html`` payload. Non-HTML bodies never leave the JVM."""
    return with_non_inlined_column(payloads, "grids", parse_html_grids(_html_body()))


def with_dated_table(payloads: DataFrame) -> DataFrame:
    """Add ``dated_table``: an ``html`` payload's first seven-column table that starts with a date.

    Header rows are skipped, as is a first body row whose first cell is 日期.
    """
    result_schema = "struct<table_idx: int, rows: array<array<string>>>"
    dated_table = select_from_grids(
        _html_body(), _find_first_dated_table, result_schema, TABLE_WIDTH
    )
    return with_non_inlined_column(payloads, "dated_table", dated_table)


def _html_body() -> Column:
    return F.when(F.col("payload_format") == "html", F.col("body"))


def _find_first_dated_table(
    grids: Iterator[Grid],
) -> tuple[int, list[list[str]]] | None:
    for table_idx, grid in enumerate(grids):
        rows = [cells for section, cells in grid if section == "body"]
        if rows and rows[0][0] == DATE_HEADING:
            del rows[0]
        if rows and re.fullmatch(DATE_PATTERN, rows[0][0]):
            return table_idx, rows
    return None


def with_ratio_records(payloads: DataFrame) -> DataFrame:
    """Add ``records``, the typed rows of either format, and ``table_error`` if extraction fails.

    Missing and malformed cells are both null; only a malformed one sets its row's ``error``.
    """
    parsed_df = with_delimited_rows(with_dated_table(with_payload_format(payloads)))
    is_table_missing = (F.col("payload_format") == "html") & F.col(
        "dated_table"
    ).isNull()
    return (
        with_non_inlined_column(parsed_df, "records", _build_ratio_records())
        .withColumn(
            "table_error",
            F.when(is_table_missing, "no_table").otherwise(F.col("delimited.error")),
        )
        .drop("payload_format", "delimited", "dated_table")
    )


@cached_expression
def _build_ratio_records() -> Column:
    return F.transform(
        F.coalesce("delimited.rows", "dated_table.rows"), _parse_ratio_row
    )


def _parse_ratio_row(cells: Column, row_idx: Column) -> Column:
    raw_values = {name: cells[idx] for idx, name in enumerate(FIGURE_COLUMNS, start=1)}
    metrics = [
        (strict_decimal if name in PUBLISHED_RATIO_COLUMNS else strict_count)(
            text
        ).alias(name)
        for name, text in raw_values.items()
    ]

    def with_error(row: Column) -> Column:
        error = F.when(row["report_date"].isNull(), "bad_date")
        for name, text in raw_values.items():
            error = error.when(row[name].isNull() & ~is_missing(text), "bad_number")
        return row.withField("error", error)

    row = F.struct(
        row_idx.alias("row_idx"), parse_date(cells[0]).alias("report_date"), *metrics
    )
    return let(row, with_error)


def reject_stale_payloads(payloads: DataFrame, zone: str = MARKET_ZONE) -> DataFrame:
    """Reject otherwise valid payloads as ``stale`` if ``newest_date`` is before the fetch date."""
    is_stale = F.col("newest_date") < local_day("fetched_at", zone)
    return payloads.withColumn(
        "reason", F.coalesce("reason", F.when(is_stale, "stale"))
    )


def validate_payloads(payloads: DataFrame, allow_stale: bool = False) -> DataFrame:
    """Add each payload's ``records``, ``newest_date`` and rejection ``reason`` (null if valid).

    The reason is the first of ``no_date_row``, ``bad_width``, ``no_table``, ``bad_date``,
    ``bad_number`` and ``stale`` that applies. Missing metrics do not cause a rejection.
    ``newest_date`` is null for a malformed payload.
    """
    errors = F.col("records.error")
    reason = F.coalesce(
        "table_error",
        *(
            F.when(F.array_contains(errors, error), error)
            for error in ("bad_date", "bad_number")
        ),
    )
    validated_payloads = (
        with_ratio_records(payloads)
        .withColumn("reason", reason)
        .withColumn(
            "newest_date",
            F.when(F.isnull("reason"), F.array_max("records.report_date")),
        )
        .drop("table_error")
    )
    return (
        validated_payloads if allow_stale else reject_stale_payloads(validated_payloads)
    )


def explode_ratio_rows(validated_payloads: DataFrame) -> DataFrame:
    """Explode each accepted payload into one row per record."""
    return (
        accepted(validated_payloads)
        .select(*DOWNLOAD_KEY, F.inline("records"))
        .drop("error")
    )


def route_ratio_payloads(payloads: DataFrame) -> DataFrame:
    """Classify each download as HTML or delimited text."""
    return deduplicate_downloads(
        with_payload_format(payloads).select(
            "payload_id", "market_id", "payload_format"
        )
    )


def extract_delimited_rows(payloads: DataFrame) -> DataFrame:
    """Return each data line's seven text fields, or one error row for a payload with no valid table."""
    parsed_df = with_delimited_rows(_filter_by_format(payloads, "csv"))
    return _explode_text_rows(
        deduplicate_downloads(parsed_df.select("payload_id", "delimited.*"))
    )


def extract_html_tables(payloads: DataFrame) -> DataFrame:
    """Return every table row in the HTML downloads, with spans expanded and rows padded."""
    return (
        deduplicate_downloads(
            with_html_grids(_filter_by_format(payloads, "html")).select(
                "payload_id", "grids"
            )
        )
        .select("payload_id", F.posexplode("grids").alias("table_idx", "grid"))
        .select("payload_id", "table_idx", F.posexplode("grid").alias("row_idx", "row"))
        .select("payload_id", "table_idx", "row_idx", "row.*")
    )


def select_dated_table(payloads: DataFrame) -> DataFrame:
    """Return the rows of each HTML download's ratio table, or one error row if it has none."""
    parsed_df = with_dated_table(_filter_by_format(payloads, "html"))
    error = F.when(F.col("dated_table").isNull(), "no_table").alias("error")
    return _explode_text_rows(
        deduplicate_downloads(parsed_df.select("payload_id", "dated_table.*", error)),
        "table_idx",
    )


def type_ratio_rows(payloads: DataFrame) -> DataFrame:
    """Parse each extracted row into a date, six numeric metrics and a row-level ``error``."""
    typed_df = deduplicate_downloads(
        with_ratio_records(payloads).select("payload_id", "records")
    )
    return typed_df.select("payload_id", F.inline("records"))


def _filter_by_format(payloads: DataFrame, payload_format: str) -> DataFrame:
    return with_payload_format(payloads).where(
        F.col("payload_format") == payload_format
    )


def _explode_text_rows(tables: DataFrame, *passthrough_cols: str) -> DataFrame:
    return tables.select(
        "*", F.posexplode_outer("rows").alias("row_idx", "cells")
    ).select(
        "payload_id",
        F.coalesce("row_idx", F.lit(-1)).alias("row_idx"),
        *passthrough_cols,
        *(F.col("cells")[idx].alias(name) for idx, name in enumerate(TEXT_COLUMNS)),
        "error",
    )
