"""Infer which value cell holds the net when a market's page layout has shifted.

Loads read the net by index, so a page with an extra or missing cell is silently misread. Stored
nets serve as ground truth: each cell that equals its row's stored net is a vote for its index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdside.functions.numbers import lenient_integer
from crowdside.operators import position_pages
from crowdside.operators.documents import DOWNLOAD_KEY, deduplicate_downloads
from crowdside.operators.page_layout import STANDARD_LAYOUT, PageLayout
from crowdside.operators.skew import join_salted, join_broadcast_or_salted
from crowdside.schemas import INSTITUTIONS, NET_COLUMNS, POSITION_KEY
from crowdside.sources.scratch import checkpoint

_LAYOUT_KEY = ("market_id", "width")


def extract_leg_cells(
    pages: DataFrame, products: DataFrame, layout: PageLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Extract each institution's row (leg) per tracked product, with ``cells`` parsed as integers.

    Rejected pages are included, and duplicate downloads are counted once. ``width`` is the number
    of cells.
    """

    def extract_legs(block: Column) -> Column:
        def build_leg(row: Column, row_index: Column) -> Column:
            return F.struct(
                block["product"].alias("product"),
                F.get(F.lit(list(INSTITUTIONS)), row_index).alias("institution"),
                F.transform(layout.cell_values(row), lenient_integer).alias("cells"),
            )

        return F.transform(block["rows"], build_leg)

    blocks_df = (
        position_pages.with_report_date(pages)
        .transform(position_pages.read_data_rows, layout)
        .transform(position_pages.read_labels, layout)
        .transform(position_pages.match_products, products)
        .transform(position_pages.expand_product_blocks)
    )
    legs = F.flatten(F.transform("blocks", extract_legs)).alias("legs")
    return (
        deduplicate_downloads(blocks_df.select(*DOWNLOAD_KEY, "report_date", legs))
        .select(*DOWNLOAD_KEY, "report_date", F.inline("legs"))
        .where(F.col("cells").isNotNull())
        .withColumn("width", F.size("cells"))
    )


def infer_net_columns(
    legs: DataFrame, positions: DataFrame, read_index: int = STANDARD_LAYOUT.net_index
) -> DataFrame:
    """Return the ``net_index`` with the most votes per market and width, and a ``shifted`` flag.

    Stored nets of null or 0 are ignored, since a missing cell also reads as 0. A layout with no
    votes falls back to the votes of all markets with the same width (``basis`` is ``pooled``).
    Ties go to the index nearest ``read_index``, the one that loads read, and then to the lower one.
    """
    # Repeated polls of a page return the same cells, so pre-aggregate to compare each leg only once.
    grouped_df = checkpoint(
        legs.groupBy(*POSITION_KEY, "institution", "width", "cells").count()
    )
    joined_df = join_salted(
        grouped_df, positions.select(*POSITION_KEY, *NET_COLUMNS), POSITION_KEY, "left"
    )
    net_by_institution = F.map_from_arrays(
        F.lit(list(INSTITUTIONS)), F.array(*NET_COLUMNS)
    )
    net = F.col("net")
    index = F.col("index")
    votes = F.col("votes")
    matching_indices = F.transform("cells", lambda cell, i: F.when(cell == net, i))
    # Every leg is also counted under a null index, which yields the totals in the same pass.
    votes_df = checkpoint(
        joined_df.withColumn(
            "net", F.nullif(net_by_institution[F.col("institution")], F.lit(0))
        )
        .withColumn(
            "index", F.explode(F.array_append(F.array_compact(matching_indices), None))
        )
        .groupBy(*_LAYOUT_KEY, "index")
        .agg(
            F.sum("count").alias("votes"),
            F.sum(F.when(net.isNotNull(), F.col("count")).otherwise(0)).alias(
                "compared"
            ),
        )
    )
    sort_key = F.struct(-votes, F.abs(index - read_index), index, votes)
    top_candidate = F.min(F.when(index.isNotNull(), sort_key))
    per_market_df = votes_df.groupBy(*_LAYOUT_KEY).agg(
        F.max(votes).alias("n_legs"),
        F.max("compared").alias("n_compared"),
        top_candidate.alias("market"),
    )
    votes_by_width_df = votes_df.groupBy("width", "index").agg(
        F.sum(votes).alias("votes")
    )
    pooled_df = votes_by_width_df.groupBy("width").agg(top_candidate.alias("pooled"))
    selected = F.coalesce("market", "pooled")
    basis_exprs = (
        F.when(F.col(name).isNotNull(), name) for name in ("market", "pooled")
    )
    return join_broadcast_or_salted(
        per_market_df, pooled_df, ["width"], pooled_df.count()
    ).select(
        *_LAYOUT_KEY,
        "n_legs",
        "n_compared",
        F.coalesce(*basis_exprs, F.lit("none")).alias("basis"),
        selected["index"].alias("net_index"),
        F.coalesce(selected["votes"], F.lit(0)).alias("n_votes"),
        (selected["index"] != read_index).alias("shifted"),
    )


def filter_confirmed_shifts(
    net_columns: DataFrame, min_votes: int = len(INSTITUTIONS)
) -> DataFrame:
    """Return the shifted layouts from ``infer_net_columns`` with enough votes for a load to use.

    A single cell may equal a stored net by chance, so the default requires a full block's votes.
    """
    confirmed_df = net_columns.where(F.col("shifted") & (F.col("n_votes") >= min_votes))
    return confirmed_df.select(*_LAYOUT_KEY, "net_index")


def reread_nets(
    legs: DataFrame, net_columns: DataFrame, read_index: int = STANDARD_LAYOUT.net_index
) -> DataFrame:
    """Re-read each leg's ``net`` at the inferred index, alongside the original ``loaded_net``.

    ``net_columns`` is the output of ``infer_net_columns``. Layouts not flagged as shifted are read
    at ``read_index``, as in a normal load.
    """
    shifted_df = checkpoint(
        net_columns.where("shifted").select(*_LAYOUT_KEY, "net_index")
    )
    net_index = F.coalesce("net_index", F.lit(read_index))

    def get_cell(index: Column) -> Column:
        return F.when(index < F.col("width"), F.get("cells", index)).otherwise(0)

    return join_broadcast_or_salted(
        legs, shifted_df, _LAYOUT_KEY, shifted_df.count(), "left"
    ).select(
        "payload_id",
        *POSITION_KEY,
        "institution",
        net_index.alias("net_index"),
        get_cell(F.lit(read_index)).alias("loaded_net"),
        get_cell(net_index).alias("net"),
    )
