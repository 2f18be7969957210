"""Queries that expose each extraction stage, from raw download to typed rows, for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdside.operators import position_pages, ratio_payloads
from crowdside.queries.common import WHITESPACE_SQL
from crowdside.sources import landing
from crowdside.sources.inputs import read_documents, read_table
from crowdside.sources.scratch import scratch_path


def scan_landing_folder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the downloads to a landing folder, scan it and return each file's metadata."""
    landing_folder = scratch_path(spark, "landing")
    landing.write_landing_folder(
        read_documents(spark, sf_dir, "landing_files"), landing_folder
    )
    return landing.receipts(landing.scan_payloads(spark, landing_folder))


LANDED_FILES_SQL = """
SELECT payload_id, market_id, feed, fetched_at,
    octet_length(raw_bytes) AS n_bytes, sha256(raw_bytes) AS content_sha256
FROM landing_files"""


def decode_landing_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode each download to text, with the charset used and a flag for lossy decoding."""
    return landing.decode_payloads(read_table(spark, sf_dir, "landing_files")).select(
        "payload_id",
        "feed",
        "charset",
        "body",
        F.col("body").contains("\N{REPLACEMENT CHARACTER}").alias("damaged"),
    )


def route_ratio_payloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each ratio payload as HTML or delimited text."""
    return ratio_payloads.route_ratio_payloads(
        read_table(spark, sf_dir, "ratio_payloads")
    )


PAYLOAD_FORMATS_SQL = f"""
SELECT DISTINCT payload_id, market_id,
    CASE WHEN regexp_matches(probe, '^<|<[tT][aA][bB][lL][eE]') THEN 'html' ELSE 'csv' END
        AS payload_format
FROM (SELECT *, left(regexp_replace(body, '^{WHITESPACE_SQL}+', ''), 4096) AS probe
    FROM ratio_payloads)"""


def extract_delimited_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the data rows of the delimited ratio payloads as seven string fields each."""
    return ratio_payloads.extract_delimited_rows(
        read_documents(spark, sf_dir, "ratio_payloads")
    )


def extract_html_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each table in the HTML ratio payloads as a rectangular grid of strings."""
    return ratio_payloads.extract_html_tables(
        read_documents(spark, sf_dir, "ratio_payloads")
    )


def select_dated_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the ratio table in each HTML payload, skipping layout, unrelated and empty tables."""
    return ratio_payloads.select_dated_table(
        read_documents(spark, sf_dir, "ratio_payloads")
    )


def type_ratio_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cast rows of both formats to a date and six numbers.

    Missing values are distinguished from malformed ones.
    """
    return ratio_payloads.type_ratio_rows(
        read_documents(spark, sf_dir, "ratio_payloads")
    )


def extract_report_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each position page's report date and its age in days at fetch time."""
    return position_pages.extract_report_dates(
        read_table(spark, sf_dir, "position_pages")
    )


DATED_PAGES_SQL = r"""
SELECT *, regexp_extract(body, '日期(\d{4}/\d{2}/\d{2})', 1) AS printed,
    CASE WHEN printed NOT LIKE '0000%' THEN try_strptime(printed, '%Y/%m/%d')::DATE END
        AS report_date
FROM position_pages"""

REPORT_DATES_SQL = f"""
SELECT DISTINCT payload_id, market_id, report_date,
    ((make_timestamp(epoch_us(fetched_at)) + INTERVAL 8 HOUR)::DATE - report_date)::INT AS age_days,
    CASE WHEN coalesce(printed, '') = '' THEN 'no_report_date'
         WHEN report_date IS NULL THEN 'bad_date' END AS error
FROM ({DATED_PAGES_SQL})"""


def extract_page_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the ordered data rows of each position page, with product label and value cells."""
    return position_pages.extract_page_rows(
        read_documents(spark, sf_dir, "position_pages")
    )


def extract_position_legs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each institution's row and net position per page and tracked product."""
    return position_pages.extract_net_positions(
        read_documents(spark, sf_dir, "position_pages"),
        read_table(spark, sf_dir, "products"),
    )


def parse_position_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the three institutional nets and the retail net for each page and tracked product."""
    return position_pages.parse_position_pages(
        read_documents(spark, sf_dir, "position_pages"),
        read_table(spark, sf_dir, "products"),
    )
