"""Parse downloaded position pages into each institution's net open interest.

A page lists products in blocks of three rows: dealers, investment trusts, foreign institutions.
Each step keeps one row per page and adds an array column, so parsing and validation need no
shuffle and stay in the JVM. Downloads are deduplicated afterwards, once each page has been
reduced to a few numbers.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdside.functions import markup
from crowdside.functions.binding import (
    cached_expression,
    let,
    literal_map,
    with_non_inlined_column,
)
from crowdside.functions.clock import MARKET_ZONE, is_weekend, local_day, parse_date
from crowdside.functions.nets import retail_net
from crowdside.functions.numbers import lenient_integer
from crowdside.operators.documents import DOWNLOAD_KEY, accepted, deduplicate_downloads
from crowdside.operators.page_layout import STANDARD_LAYOUT, PageLayout
from crowdside.operators.skew import (
    broadcast_rows,
    join_salted,
    join_broadcast_or_salted,
)
from crowdside.schemas import INSTITUTIONS, NET_COLUMNS
from crowdside.sources.scratch import checkpoint

# The report date pattern, and the expected institution name for each row of a product block.
REPORT_DATE_PATTERN = r"日期([0-9]{4}/[0-9]{2}/[0-9]{2})"
INSTITUTION_NAMES = {"prop": "自營商", "itf": "投信", "foreign": "外資"}

# A lookup table up to this size is inlined in the query plan; a larger one is broadcast or joined.
MAX_INLINE_PRODUCTS = 1_000


def with_report_date(pages: DataFrame) -> DataFrame:
    """Add ``report_date`` from the first date marker in the raw body, and ``date_error`` on failure."""
    date_text = F.regexp_extract(F.coalesce("body", F.lit("")), REPORT_DATE_PATTERN, 1)
    return (
        with_non_inlined_column(pages, "printed", date_text)
        .withColumns(_parse_report_date())
        .drop("printed")
    )


@cached_expression
def _parse_report_date() -> dict[str, Column]:
    report_date = parse_date(F.col("printed"))
    error = F.when(F.col("printed") == "", "no_report_date").when(
        report_date.isNull(), "bad_date"
    )
    return {"report_date": report_date, "date_error": error}


def read_data_rows(
    pages: DataFrame, layout: PageLayout = STANDARD_LAYOUT, only: Column | None = None
) -> DataFrame:
    """Add ``data_rows``, the HTML of each data row; empty for pages that fail the ``only`` predicate."""
    rows = _parse_data_rows(layout)
    if only is not None:
        rows = F.when(only, rows).otherwise(F.array())
    return with_non_inlined_column(pages, "data_rows", rows)


@cached_expression
def _parse_data_rows(layout: PageLayout) -> Column:
    return let(layout.abbreviate(F.col("body")), layout.data_rows)


def read_labels(pages: DataFrame, layout: PageLayout = STANDARD_LAYOUT) -> DataFrame:
    """Add ``labels``, the product name in each of the ``data_rows``, or null for an unlabelled row."""
    return with_non_inlined_column(pages, "labels", _parse_row_labels(layout))


@cached_expression
def _parse_row_labels(layout: PageLayout) -> Column:
    return F.transform("data_rows", layout.label)


def match_products(pages: DataFrame, products: DataFrame) -> DataFrame:
    """Replace ``labels`` with ``row_products``: each label's product code, or null if untracked."""
    lookup_df = products.select("product_name", "product")
    entries = lookup_df.take(MAX_INLINE_PRODUCTS + 1)
    if len(entries) <= MAX_INLINE_PRODUCTS:
        codes = literal_map(dict(entries), "string")
    elif lookup_df.count() <= broadcast_rows(pages):
        pages, codes = _broadcast_lookup_codes(pages, dict(lookup_df.collect())), F.col(
            "codes"
        )
    else:
        pages, codes = _shuffle_join_codes(checkpoint(pages), lookup_df), F.col("codes")
    row_products = F.transform("labels", lambda label: F.try_element_at(codes, label))
    return with_non_inlined_column(pages, "row_products", row_products).drop(
        "labels", "codes"
    )


def _broadcast_lookup_codes(
    pages: DataFrame, codes_by_name: dict[str, str]
) -> DataFrame:
    """Add ``codes``, a map from each page's labels to their product codes, without a shuffle.

    Spark map lookups are linear scans, so a large lookup table is broadcast as a Python dict.
    """
    broadcast_lookup = pages.sparkSession.sparkContext.broadcast(codes_by_name)

    @F.arrow_udf("map<string, string>")
    def lookup_codes(labels: pa.Array) -> pa.Array:
        lookup = broadcast_lookup.value
        matches = [
            [(name, lookup[name]) for name in set(names) if name in lookup]
            for names in labels.to_pylist()
        ]
        return pa.array(matches, pa.map_(pa.string(), pa.string()))

    return with_non_inlined_column(pages, "codes", lookup_codes("labels"))


def _shuffle_join_codes(pages: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Add ``codes`` by joining a lookup table that is too large to broadcast.

    Common products appear on every page and skew the join key, so the join is salted.
    """
    names = pages.select(
        "payload_id", F.explode(F.array_compact("labels")).alias("product_name")
    )
    codes = (
        join_salted(names.distinct(), lookup_df, ["product_name"], sized_by=names)
        .groupBy("payload_id")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("product_name", "product"))
            ).alias("codes")
        )
    )
    return join_salted(pages, codes, ["payload_id"], "left")


def expand_product_blocks(pages: DataFrame) -> DataFrame:
    """Replace the row arrays with ``blocks``: each product's last labelled row and the next two.

    Rows are selected by index only, so a short block includes rows from the next product, and
    rows past the end of the page are null.
    """
    return with_non_inlined_column(pages, "blocks", _build_product_blocks()).drop(
        "data_rows", "row_products"
    )


@cached_expression
def _build_product_blocks() -> Column:
    rows = F.col("data_rows")
    row_products = F.col("row_products")

    def find_block_start(product: Column) -> Column:
        return (F.size(rows) - F.array_position(F.reverse(row_products), product)).cast(
            "int"
        )

    def build_block(start_idx: Column) -> Column:
        return F.struct(
            F.get(row_products, start_idx).alias("product"),
            start_idx.alias("anchor"),
            F.array(
                *(F.get(rows, start_idx + offset) for offset in range(len(NET_COLUMNS)))
            ).alias("rows"),
        )

    start_indices = F.transform(
        F.array_distinct(F.array_compact(row_products)), find_block_start
    )
    return F.transform(start_indices, build_block)


def pivot_institutions(
    pages: DataFrame,
    layout: PageLayout = STANDARD_LAYOUT,
    shifts: DataFrame | None = None,
) -> DataFrame:
    """Replace ``blocks`` with ``records``: each product's institutional and retail net positions.

    A missing net position defaults to 0. A malformed one is null and makes the retail net null.

    ``shifts`` overrides ``net_index`` by ``market_id`` and ``width`` (the number of value cells in
    a row). Out-of-range indices are ignored, and the smallest is used if a key has several.
    """
    if shifts is None:
        return with_non_inlined_column(
            pages, "records", _build_position_records(layout, False)
        ).drop("blocks")
    net_index = F.col("net_index")
    overrides = checkpoint(
        shifts.where(net_index.between(0, F.col("width") - 1))
        .groupBy("market_id", "width")
        .agg(F.min(net_index).cast("int").alias("net_index"))
    )
    index_by_width = F.map_from_entries(
        F.collect_list(F.struct("width", "net_index"))
    ).alias("shifts")
    market_overrides = overrides.groupBy("market_id").agg(index_by_width)
    pages = join_broadcast_or_salted(
        pages, market_overrides, ["market_id"], overrides.count(), "left"
    )
    return with_non_inlined_column(
        pages, "records", _build_position_records(layout, True)
    ).drop("blocks", "shifts")


@cached_expression
def _build_position_records(layout: PageLayout, has_shifts: bool) -> Column:
    def get_shifted_cell(cells: Column) -> Column:
        override_index = F.try_element_at("shifts", F.size(cells))
        return F.get(cells, F.coalesce(override_index, F.lit(layout.net_index)))

    def extract_net_text(row: Column) -> Column:
        if not has_shifts:
            return layout.net_text(row)
        default_text = F.when(F.col("shifts").isNull(), layout.net_text(row))
        return default_text.otherwise(let(layout.cell_values(row), get_shifted_cell))

    def build_record(block: Column) -> Column:
        def build_struct(nets: Column) -> Column:
            net_fields = [nets[idx].alias(name) for idx, name in enumerate(NET_COLUMNS)]
            retail_field = retail_net(F.struct(*net_fields)).alias("retail_net")
            return F.struct(
                block["product"].alias("product"), *net_fields, retail_field
            )

        nets = F.transform(
            block["rows"], lambda row: lenient_integer(extract_net_text(row))
        )
        return let(nets, build_struct)

    return F.transform("blocks", build_record)


def reject_weekend_pages(pages: DataFrame, zone: str = MARKET_ZONE) -> DataFrame:
    """Reject pages fetched on a weekend regardless of report date, overriding any other ``reason``."""
    reason = F.when(is_weekend("fetched_at", zone), "weekend").otherwise(
        F.col("reason")
    )
    return pages.withColumn("reason", reason)


def validate_pages(
    pages: DataFrame,
    products: DataFrame,
    force: bool = False,
    layout: PageLayout = STANDARD_LAYOUT,
    shifts: DataFrame | None = None,
) -> DataFrame:
    """Add each page's ``report_date``, ``records`` and rejection ``reason`` (null if valid).

    The reason is the first of ``weekend``, ``no_report_date``, ``bad_date``, ``bad_number`` and
    ``no_products`` that applies. ``force`` disables the weekend check. The overrides in ``shifts``
    (see ``pivot_institutions``) apply to both parsing and validation.
    """
    dated_pages = (
        with_report_date(pages)
        .withColumn("reason", F.col("date_error"))
        .drop("date_error")
    )
    reason = F.coalesce(
        "reason",
        F.when(
            F.exists("records", lambda record: record["retail_net"].isNull()),
            "bad_number",
        ),
        F.when(F.size("records") == 0, "no_products"),
    )
    return (
        (dated_pages if force else reject_weekend_pages(dated_pages))
        .transform(read_data_rows, layout, only=F.col("reason").isNull())
        .transform(read_labels, layout)
        .transform(match_products, products)
        .transform(expand_product_blocks)
        .transform(pivot_institutions, layout, shifts)
        .withColumn("reason", reason)
    )


def position_rows(validated_pages: DataFrame) -> DataFrame:
    """Return one row per product for each accepted page."""
    return accepted(validated_pages).select(
        *DOWNLOAD_KEY, "report_date", F.inline("records")
    )


def to_archive_rows(validated_pages: DataFrame) -> DataFrame:
    """Convert accepted pages to archive rows, using the report date shown on each page."""
    return accepted(validated_pages).select(
        *DOWNLOAD_KEY, "report_date", F.col("body").alias("html_content")
    )


def extract_report_dates(pages: DataFrame) -> DataFrame:
    """Return each page's report date and its age in days at fetch time."""
    return deduplicate_downloads(
        with_report_date(pages).select(
            "payload_id",
            "market_id",
            "report_date",
            F.datediff(local_day("fetched_at"), "report_date").alias("age_days"),
            F.col("date_error").alias("error"),
        )
    )


def extract_page_rows(
    pages: DataFrame, layout: PageLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Return every data row of each page with its index, product label and cell values."""
    cell_values = F.transform("data_rows", layout.cell_values).alias("cell_values")
    labelled_pages = read_labels(read_data_rows(pages, layout), layout)
    return (
        deduplicate_downloads(
            labelled_pages.select("payload_id", "labels", cell_values)
        )
        .select(
            "payload_id",
            "labels",
            F.posexplode("cell_values").alias("row_idx", "cell_values"),
        )
        .select(
            "payload_id",
            "row_idx",
            F.get("labels", "row_idx").alias("label"),
            "cell_values",
        )
    )


def extract_net_positions(
    pages: DataFrame, products: DataFrame, layout: PageLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Return the row index and the raw and parsed net position per page, tracked product and institution."""
    return _extract_legs(pages, products, layout).select(
        "payload_id",
        "product",
        "institution",
        "row_idx",
        "net_text",
        lenient_integer(F.col("net_text")).alias("net"),
    )


def audit_role_labels(
    pages: DataFrame, products: DataFrame, layout: PageLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Report institution rows that are missing, mislabelled or have no net position cell.

    These are warnings only: the rows are still loaded, with missing values defaulting to 0.
    """
    issue = (
        F.when(F.col("row_idx").isNull(), "row_missing")
        .when(~F.col("is_named"), "label_mismatch")
        .when(F.col("net_text").isNull(), "value_missing")
    )
    return (
        _extract_legs(pages, products, layout, check_names=True)
        .select(
            "payload_id", "market_id", "product", "institution", issue.alias("issue")
        )
        .where(F.col("issue").isNotNull())
    )


def parse_position_pages(
    pages: DataFrame, products: DataFrame, layout: PageLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Return one record per tracked product for each valid page, including weekend fetches."""
    validated_pages = validate_pages(pages, products, force=True, layout=layout).drop(
        "body"
    )
    return position_rows(deduplicate_downloads(validated_pages)).select(
        "payload_id",
        "fetched_at",
        "market_id",
        "product",
        "report_date",
        *NET_COLUMNS,
        "retail_net",
    )


def _extract_legs(
    pages: DataFrame, products: DataFrame, layout: PageLayout, check_names: bool = False
) -> DataFrame:
    institutions = F.lit(list(INSTITUTIONS))
    expected_names = F.lit(
        [INSTITUTION_NAMES[institution] for institution in INSTITUTIONS]
    )

    def build_legs(block: Column) -> Column:
        def build_leg(row: Column, offset: Column) -> Column:
            fields = [
                block["product"].alias("product"),
                F.get(institutions, offset).alias("institution"),
                F.when(row.isNotNull(), block["anchor"] + offset).alias("row_idx"),
                layout.net_text(row).alias("net_text"),
            ]
            if check_names:
                fields.append(
                    markup.text_of(row)
                    .contains(F.get(expected_names, offset))
                    .alias("is_named")
                )
            return F.struct(*fields)

        return F.transform(block["rows"], build_leg)

    legs = F.flatten(F.transform("blocks", build_legs)).alias("legs")
    labelled_pages = read_labels(read_data_rows(pages, layout), layout)
    pages_with_blocks = expand_product_blocks(match_products(labelled_pages, products))
    deduplicated_pages = deduplicate_downloads(
        pages_with_blocks.select("payload_id", "market_id", legs)
    )
    return deduplicated_pages.select("payload_id", "market_id", F.inline("legs"))
