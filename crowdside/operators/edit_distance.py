"""Exact edit-distance similarity join, and fuzzy matching of product labels built on it.

One edit changes at most q of a string's q-grams, so similar strings must share a minimum number of
them (Gravano et al., "Approximate String Joins in a Database (Almost) for Free", 2001). With grams
sorted rarest first, such strings must share one of their first few grams, so only those are joined
(prefix filtering). A suffix common to every name therefore generates no candidate pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdside.functions.binding import let
from crowdside.operators.skew import join_salted
from crowdside.sources.scratch import checkpoint

_MAX_GRAM_LENGTH = 3
_GRAM_KEY = ("gram", "nth")


def suggest_products(
    labels: DataFrame, products: DataFrame, max_edit_ratio: float = 0.5
) -> DataFrame:
    """Annotate each ``label`` with the closest product name found by ``edit_distance_join``.

    Ties are broken by the smallest ``product_name``. ``n_nearest`` counts the names at that
    ``distance``: more than 1 means the suggestion is ambiguous, and 0 means there is no match.
    """
    pairs = edit_distance_join(
        labels.select("label"), products.select("product_name"), max_edit_ratio
    )
    nearest = F.min(F.struct("distance", "product_name", "n_nearest")).alias("nearest")
    best_matches = checkpoint(
        pairs.groupBy("label", "distance")
        .agg(
            F.min("product_name").alias("product_name"), F.count("*").alias("n_nearest")
        )
        .groupBy("label")
        .agg(nearest)
        .select("label", "nearest.*")
    )
    matched_products = join_salted(
        best_matches, products.select("product_name", "product"), ["product_name"]
    )
    suggestions = labels.join(matched_products, "label", "left").fillna(
        {"n_nearest": 0}
    )
    return suggestions.select(
        *labels.columns, "product_name", "product", "distance", "n_nearest"
    )


def edit_distance_join(
    left: DataFrame, right: DataFrame, max_edit_ratio: float
) -> DataFrame:
    """Join two single-column DataFrames on Levenshtein distance, measured in code points.

    A pair matches if its ``distance`` is at most ``max_edit_ratio`` times the longer string's
    length. Inputs are deduplicated, and null or empty strings never match.
    """
    left_text, right_text = (F.col(name) for name in (*left.columns, *right.columns))
    return (
        find_candidate_pairs(left, right, max_edit_ratio)
        .withColumn("distance", F.levenshtein(left_text, right_text))
        .where(
            F.col("distance")
            <= max_edit_ratio * F.greatest(F.length(left_text), F.length(right_text))
        )
    )


def find_candidate_pairs(
    left: DataFrame, right: DataFrame, max_share: float
) -> DataFrame:
    """Return the pairs that pass the length and q-gram filters, a superset of the true matches."""
    if not 0 <= max_share < 1:
        raise ValueError(
            "max_share must be at least 0 and below 1, at which any texts are close"
        )
    # Use the largest q for which at least half of the grams are unaffected by the allowed edits.
    q = max(
        size
        for size in range(1, _MAX_GRAM_LENGTH + 1)
        if size == 1 or 2 * size * max_share <= 1
    )
    tagged_inputs = (
        df.toDF("text").withColumn("side", F.lit(side))
        for side, df in enumerate((left, right))
    )
    texts = checkpoint(
        next(tagged_inputs)
        .union(next(tagged_inputs))
        .where("text != ''")
        .distinct()
        .withColumns({"id": F.unhex(F.sha2("text", 256)), "length": F.length("text")})
    )
    prefixes = checkpoint(_build_gram_prefixes(texts, q, max_share))
    left_prefixes, right_prefixes = (
        prefixes.where(F.col("side") == side).select(
            *_GRAM_KEY,
            *(F.col(name).alias(f"{name}{side}") for name in ("id", "length", "rest")),
        )
        for side in (0, 1)
    )
    max_length = F.greatest("length0", "length1")
    max_edits = F.floor(max_share * max_length)
    id_pairs = checkpoint(
        left_prefixes.join(right_prefixes, list(_GRAM_KEY))
        .where(max_length - F.least("length0", "length1") <= max_edits)
        .where(F.least("rest0", "rest1") >= max_length + q - 1 - q * max_edits)
        .select("id0", "id1")
        .distinct()
    )
    text_pairs = id_pairs
    for side, name in enumerate((*left.columns, *right.columns)):
        text_lookup = (
            texts.where(F.col("side") == side)
            .select("id", "text")
            .toDF(f"id{side}", name)
        )
        text_pairs = join_salted(
            text_pairs, text_lookup, [f"id{side}"], sized_by=id_pairs
        )
    return text_pairs.select(*left.columns, *right.columns)


def _build_gram_prefixes(texts: DataFrame, q: int, max_edit_ratio: float) -> DataFrame:
    """Return each string's rarest q-grams, with ``rest`` counting the grams from that one onward.

    Strings are padded at both ends, and ``nth`` distinguishes repeated occurrences of a gram.
    """
    padding = F.array_repeat(F.lit(" "), q - 1)
    start_positions = F.sequence(F.lit(1), F.col("length") + q - 1)
    gram_array = let(
        F.concat(padding, F.regexp_extract_all("text", F.lit("(?s)(.)")), padding),
        lambda chars: F.transform(
            start_positions, lambda start: F.array_join(F.slice(chars, start, q), "")
        ),
    )
    grams = checkpoint(
        texts.withColumn("gram", F.explode(gram_array))
        .groupBy("side", "id", "length", "gram")
        .count()
        .withColumn("nth", F.explode(F.sequence(F.lit(1), "count")))
    )
    pair_count = (
        F.count_if(F.col("side") == 0) * F.count_if(F.col("side") == 1)
    ).alias("pairs")
    rarity_window = Window.partitionBy("side", "id").orderBy("pairs", *_GRAM_KEY)
    # Lower bound on the grams shared with any match; the epsilon only guards against rounding.
    min_overlap = F.col("length") * (1 - q * max_edit_ratio) + q - 1 - 1e-6
    return (
        join_salted(grams, grams.groupBy(*_GRAM_KEY).agg(pair_count), _GRAM_KEY)
        .withColumn("rest", F.col("length") + q - F.row_number().over(rarity_window))
        .where((F.col("rest") >= min_overlap) & (F.col("pairs") > 0))
    )
