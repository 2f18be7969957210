"""Validate fuzzy label-to-product matches against the figures reported under each label.

Names of different products often differ by one character, so name similarity is weak evidence.
Figures are stronger: a renamed product reports the nets stored for it, and does not appear on
the same page as its tracked name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdside.operators import position_pages
from crowdside.operators.documents import DOWNLOAD_KEY, deduplicate_downloads
from crowdside.operators.edit_distance import suggest_products
from crowdside.operators.page_layout import STANDARD_LAYOUT, PageLayout
from crowdside.operators.skew import join_salted, join_broadcast_or_salted
from crowdside.schemas import NET_COLUMNS, POSITION_KEY
from crowdside.sources.scratch import checkpoint


def extract_labelled_nets(
    pages: DataFrame, layout: PageLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Extract the nets under each ``label`` of each page, as a load would if it were tracked.

    Rejected pages are included, and duplicate downloads are counted once.
    """
    parsed_df = (
        position_pages.with_report_date(pages)
        .transform(position_pages.read_data_rows, layout)
        .transform(position_pages.read_labels, layout)
        .withColumnRenamed("labels", "row_products")
        .transform(position_pages.expand_product_blocks)
        .transform(position_pages.pivot_institutions, layout)
    )
    return (
        deduplicate_downloads(parsed_df.select(*DOWNLOAD_KEY, "report_date", "records"))
        .select(*DOWNLOAD_KEY, "report_date", F.inline("records"))
        .withColumnRenamed("product", "label")
        .where("label != ''")
    )


def confirm_label_products(
    pages: DataFrame, products: DataFrame, positions: DataFrame, max_share: float = 0.5
) -> DataFrame:
    """Return each untracked label similar to a tracked name, with a ``verdict`` on that ``product``.

    Of the label's ``n_pages``, ``n_beside`` also list the product under its tracked name,
    ``n_compared`` have a stored row for the product, and ``n_equal`` match that row's nets exactly.
    Stored rows with a null or only zeros are ignored as uninformative. The label is ``confirmed``
    if most compared pages match. Otherwise it is ``refuted`` if any page was compared or most pages
    list both names, and ``unproven`` in all other cases.
    """
    blocks_df = checkpoint(
        extract_labelled_nets(pages).withColumn("shown", F.array(*NET_COLUMNS))
    )
    is_tracked = F.col("label") == F.col("product_name")
    untracked_df = (
        blocks_df.select("label").distinct().join(products, is_tracked, "left_anti")
    )
    candidates_df = checkpoint(
        suggest_products(untracked_df, products, max_share).where("n_nearest > 0")
    )

    page_labels_df = blocks_df.selectExpr(
        "payload_id", "label AS product_name", "true AS is_beside"
    )
    # Repeated polls of a page return the same nets, so pre-aggregate to compare them only once.
    grouped_df = checkpoint(
        join_broadcast_or_salted(
            blocks_df, candidates_df, ["label"], candidates_df.count()
        )
        .join(page_labels_df, ["payload_id", "product_name"], "left")
        .groupBy("label", "distance", *POSITION_KEY, "shown")
        .agg(F.count("*").alias("pages"), F.count("is_beside").alias("beside"))
    )
    stored_nets = F.col("stored")
    n_pages = F.col("pages")
    reference_df = (
        positions.dropna(subset=list(NET_COLUMNS))
        .select(*POSITION_KEY, F.array(*NET_COLUMNS).alias("stored"))
        .where(F.exists(stored_nets, lambda net: net != 0))
    )
    verdict = (
        F.when(2 * F.col("n_equal") > F.col("n_compared"), "confirmed")
        .when(
            (F.col("n_compared") > 0) | (2 * F.col("n_beside") > F.col("n_pages")),
            "refuted",
        )
        .otherwise("unproven")
    )
    return (
        join_salted(grouped_df, reference_df, POSITION_KEY, "left")
        .groupBy("label", "product", "distance")
        .agg(
            F.sum(n_pages).alias("n_pages"),
            F.sum("beside").alias("n_beside"),
            F.sum(F.when(stored_nets.isNotNull(), n_pages).otherwise(0)).alias(
                "n_compared"
            ),
            F.sum(F.when(stored_nets == F.col("shown"), n_pages).otherwise(0)).alias(
                "n_equal"
            ),
        )
        .withColumn("verdict", verdict)
    )


def with_confirmed_labels(products: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Add each confirmed label to the product dictionary as an alias, for use in any load.

    ``verdicts`` is the output of ``confirm_label_products``. A label that has ever appeared on the
    same page as the product's tracked name is excluded, since its block could replace the real one.
    Labels mapped to multiple products are also excluded, and tracked names are never remapped.
    """
    is_safe = (F.col("verdict") == "confirmed") & (F.col("n_beside") == 0)
    aliases_df = (
        verdicts.groupBy(F.col("label").alias("product_name"))
        .agg(
            F.min("product").alias("product"),
            (F.every(is_safe) & (F.min("product") == F.max("product"))).alias(
                "is_taken"
            ),
        )
        .where("is_taken")
        .join(products, "product_name", "left_anti")
    )
    return products.select("product_name", "product").union(aliases_df.drop("is_taken"))
