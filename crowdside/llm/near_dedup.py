"""Near-duplicate detection: min-max hashing finds candidates, exact Jaccard similarity verifies.

1. Documents with identical shingle sets are deduplicated to the one with the smallest id.
2. The signature of each remaining document is split into LSH bands. Documents that share a band are
   grouped by the smallest id with that band, their pivot, so a group of near duplicates is compared
   once or twice instead of once per band.
3. A task compares the full shingle sets of a group and returns a spanning forest, never all edges.
4. A group too large for one task is first compared within blocks. After that, only documents
   outside its largest component need comparing with the other blocks, and only if they have enough
   shared shingles to match anything. As a result, neither a very large cluster of near duplicates
   nor a widely quoted passage takes quadratic time, and no candidate is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdside.llm.buckets import partition_records, reduce_buckets, take
from crowdside.llm.corpus import (
    HOT_KEY_ROWS,
    Stage,
    join_doc_results,
    select_texts_with_id,
    skew_safe_join,
    map_batches,
    temp_column_name,
    workspace,
)
from crowdside.llm.jaccard import JaccardThreshold
from crowdside.llm.minmax_hash import (
    MinMaxHasher,
    label_connected_components,
    pairwise_intersection_sizes,
    shingle_sets,
)
from crowdside.operators.components import connected_components
from crowdside.operators.skew import join_broadcast_or_salted
from crowdside.sources.scratch import checkpoint

# For block sizing, a document has a base weight of one, plus one per this many shingles.
_SHINGLES_PER_WEIGHT = 2048

_SHINGLE_DTYPE = np.dtype([("key", "<u8"), ("doc_id", "<i8"), ("is_shared", "?")])
_SHINGLES_PER_BUCKET = 1 << 20


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    miss_rate: float = 1e-7,
    block_docs: int = 256,
) -> DataFrame:
    """Cluster near duplicates and add ``n_shingles``, ``component_id`` and ``kept``.

    A document's shingle set is its distinct n-grams of ``shingle_words`` words, with A-Z
    lowercased; a shorter document is a single shingle. Two documents match if the Jaccard
    similarity of their sets is at least ``similarity``. ``component_id`` is the smallest id in a
    connected component of matches, and that document is ``kept``. LSH misses a pair exactly at the
    threshold with probability ``miss_rate``, and a more similar pair far less often. Matches are
    verified on the full sets of 64-bit shingle hashes. ``block_docs`` only bounds memory.

    Null, empty and blank texts have no shingles, match nothing and are kept. Rows with a null
    ``doc_id`` are also kept, with null ``n_shingles`` and ``component_id``.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    threshold = JaccardThreshold.of(similarity)
    texts = select_texts_with_id(docs)
    with workspace(docs.sparkSession) as stage:
        signatures = stage(
            _compute_signatures(
                texts, shingle_words, MinMaxHasher(similarity, miss_rate)
            )
        )
        canonical_ids = signatures.groupBy("digest").agg(F.min("doc_id").alias("node"))
        doc_nodes = skew_safe_join(
            signatures.drop("bands"), canonical_ids, "digest"
        ).groupBy("doc_id")
        doc_nodes = stage(
            doc_nodes.agg(*(F.min(name).alias(name) for name in ("node", "n_shingles")))
        )
        deduplicated = signatures.join(
            doc_nodes.where("doc_id = node"), "doc_id", "semi"
        )
        members = stage(_gathered(stage(deduplicated.drop("digest")), stage))
        member_texts = join_broadcast_or_salted(
            texts, members.select("doc_id").distinct(), ["doc_id"], members.count()
        )
        candidates = stage(member_texts.dropDuplicates(["doc_id"]))

        def find_edges(tiles: DataFrame) -> DataFrame:
            return _links(
                skew_safe_join(stage(tiles), candidates, "doc_id"),
                shingle_words,
                threshold,
            )

        n_blocks = F.ceil(F.sum(_doc_weight()) / block_docs).alias("blocks")
        members = stage(
            skew_safe_join(members, members.groupBy("pivot").agg(n_blocks), "pivot")
        )
        roots = connected_components(
            find_edges(_build_intra_block_tiles(members)), HOT_KEY_ROWS
        )
        if not (split_members := members.where("blocks > 1")).isEmpty():
            isolated = _find_isolated_members(
                split_members, candidates, shingle_words, threshold
            )
            tiles = _build_cross_block_tiles(
                split_members.join(isolated, "doc_id", "anti"), roots, block_docs, stage
            )
            roots = connected_components(
                roots.unionByName(find_edges(tiles)), HOT_KEY_ROWS
            )

        component_id = F.coalesce("root", "node").alias("component_id")
        results = skew_safe_join(doc_nodes, roots, "node", how="left")
        results = checkpoint(results.select("doc_id", "n_shingles", component_id))

    component_id = F.coalesce("component_id", "doc_id")
    return join_doc_results(docs, results).withColumns(
        {
            "n_shingles": F.coalesce(
                "n_shingles", F.when(F.col("doc_id").isNotNull(), 0)
            ),
            "component_id": component_id,
            "kept": component_id.eqNullSafe(F.col("doc_id")),
        }
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, one per id, with the input columns.

    Among rows that share an id, the smallest is kept, comparing column by column with nulls first.
    All rows with a null id are kept. Only ids with a row to drop are joined back, and only rows
    with a duplicate id are compared.
    """
    has_id = F.col("doc_id").isNotNull()
    is_repeated_col = temp_column_name()
    affected_ids = checkpoint(
        find_near_duplicates(docs, shingle_words, similarity)
        .where(has_id)
        .groupBy("doc_id")
        .agg(F.min("kept").alias("kept"), F.count("*").alias("n_rows"))
        .where("NOT kept OR n_rows > 1")
        .select("doc_id", F.col("kept").alias(is_repeated_col))
    )
    n_affected, n_repeated = affected_ids.agg(
        F.count("*"), F.count_if(is_repeated_col)
    ).first()
    input_cols = [
        F.col("`{}`".format(name.replace("`", "``"))) for name in docs.columns
    ]
    unaffected_df = (
        join_doc_results(docs, affected_ids, n_affected)
        .where(F.col(is_repeated_col).isNull())
        .select(input_cols)
    )
    if not n_repeated:
        return unaffected_df
    repeated_df = join_doc_results(
        docs, affected_ids.where(F.col(is_repeated_col)), n_repeated
    ).where(F.col(is_repeated_col))
    deduplicated_df = repeated_df.groupBy("doc_id").agg(
        F.min(F.struct(*input_cols)).alias("row")
    )
    return unaffected_df.union(deduplicated_df.select("row.*"))


def flag_near_duplicates(
    df: DataFrame, originals: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Add ``is_later_copy``: whether ``find_near_duplicates`` drops the row's id in ``originals``.

    This identifies a near duplicate even after its text has been rewritten and no longer matches
    anything. A row whose ``doc_id`` is null or missing from ``originals`` is not flagged.
    """
    duplicates = find_near_duplicates(originals, shingle_words, similarity).where(
        "NOT kept"
    )
    duplicates = checkpoint(
        duplicates.select("doc_id", F.lit(True).alias("is_later_copy")).distinct()
    )
    flagged_df = join_doc_results(df, duplicates, duplicates.count())
    return flagged_df.withColumn("is_later_copy", F.col("is_later_copy").isNotNull())


def _compute_signatures(
    texts: DataFrame, shingle_words: int, hasher: MinMaxHasher
) -> DataFrame:
    """Compute the size, 128-bit digest and LSH bands of each non-empty shingle set."""

    def hash_batch(batch: pa.RecordBatch) -> Iterator[list]:
        doc_shingles = zip(
            batch["doc_id"].to_pylist(), shingle_sets(batch["text"], shingle_words)
        )
        rows = [
            (
                doc_id,
                len(shingles),
                xxhash.xxh3_128_digest(shingles),
                hasher.signature(shingles),
            )
            for doc_id, shingles in doc_shingles
            if len(shingles)
        ]
        if rows:
            *columns, signatures = map(list, zip(*rows))
            yield [*columns, list(hasher.bands(np.stack(signatures)))]

    schema = "doc_id long, n_shingles long, digest binary, bands array<long>"
    return map_batches(texts, hash_batch, schema)


def _gathered(signed: DataFrame, stage: Stage) -> DataFrame:
    """Pair each document with the ``pivot`` (smallest id) of every band it shares with another."""
    bands = signed.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    id_ranges = bands.groupBy("band").agg(
        F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")
    )
    pivots = stage(id_ranges.where("pivot < last").drop("last"))
    return (
        join_broadcast_or_salted(bands, pivots, ["band"], pivots.count())
        .drop("band")
        .distinct()
    )


def _doc_weight() -> Column:
    return 1 + F.col("n_shingles") / _SHINGLES_PER_WEIGHT


def _block_index(blocks: str) -> Column:
    return F.pmod(F.xxhash64("pivot", "doc_id"), F.col(blocks))


def _build_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block of a group. The pivot is added to every tile to connect them."""
    tile = F.xxhash64("pivot", _block_index("blocks")).alias("tile")
    return members.select(
        tile, F.explode(F.array("pivot", "doc_id")).alias("doc_id")
    ).distinct()


def _find_isolated_members(
    members: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    threshold: JaccardThreshold,
) -> DataFrame:
    """Return the ``members`` with too many unshared shingles to match any other member."""

    def deduplicate_shingles(shingles: np.ndarray) -> np.ndarray:
        _, first_indices, counts = np.unique(
            shingles["key"], return_index=True, return_counts=True
        )
        distinct = take(shingles, first_indices)
        distinct["is_shared"] |= counts > 1
        return distinct

    def extract_shingles(batch: pa.RecordBatch) -> np.ndarray:
        sets = list(shingle_sets(batch["text"], shingle_words))
        shingles = np.zeros(sum(map(len, sets)), _SHINGLE_DTYPE)
        shingles["key"] = np.concatenate(sets)
        shingles["doc_id"] = np.repeat(batch["doc_id"].to_numpy(), list(map(len, sets)))
        return deduplicate_shingles(shingles)

    def count_unshared(shingles: np.ndarray) -> Iterator[pa.RecordBatch]:
        distinct = deduplicate_shingles(shingles)
        counts = np.unique(
            distinct["doc_id"][~distinct["is_shared"]], return_counts=True
        )
        yield pa.record_batch(list(counts), names=["doc_id", "own"])

    sizes = members.select("doc_id", "n_shingles").distinct()
    n_buckets = sizes.agg(F.sum("n_shingles")).first()[0] // _SHINGLES_PER_BUCKET
    partitioned = partition_records(
        texts.join(sizes, "doc_id", "semi"), extract_shingles, n_buckets
    )
    unshared_counts = reduce_buckets(
        partitioned, _SHINGLE_DTYPE, count_unshared, "doc_id long, own long"
    )
    unshared_counts = (
        unshared_counts.groupBy("doc_id")
        .agg(F.sum("own").alias("own"))
        .join(sizes, "doc_id")
    )
    n_shared = F.col("n_shingles") - F.col("own")
    return unshared_counts.where(
        ~threshold.is_met(n_shared, n_shared + F.col("n_shingles"))
    )


def _build_cross_block_tiles(
    members: DataFrame, roots: DataFrame, block_docs: int, stage: Stage
) -> DataFrame:
    """Build tiles that pair each non-core block of a group with every block of that group.

    The core is the group's largest component by weight. Non-core blocks (``stray_blocks``) are
    numbered before core blocks.
    """
    labelled = members.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    root = F.coalesce("root", "doc_id").alias("root")
    labelled = stage(
        labelled.select("pivot", "doc_id", _doc_weight().alias("weight"), root)
    )
    component_weights = labelled.groupBy("pivot", "root").agg(
        F.sum("weight").alias("weight")
    )
    layouts = component_weights.groupBy("pivot").agg(
        F.max_by("root", F.struct("weight", "root")).alias("core"),
        F.ceil(F.max("weight") / block_docs).alias("core_blocks"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_docs).alias("stray_blocks"),
    )
    is_core = F.col("root") == F.col("core")
    n_non_core_blocks = F.col("stray_blocks")
    block = F.when(is_core, n_non_core_blocks + _block_index("core_blocks")).otherwise(
        _block_index("stray_blocks")
    )
    n_paired_blocks = n_non_core_blocks + F.when(is_core, 0).otherwise(
        F.col("core_blocks")
    )
    paired_block = F.explode(F.sequence(F.lit(0), n_paired_blocks - 1))
    block_pairs = skew_safe_join(
        labelled, layouts.where(n_non_core_blocks > 0), "pivot"
    )
    block_pairs = block_pairs.select(
        "pivot", "doc_id", block.alias("own"), paired_block.alias("other")
    )
    tile = F.xxhash64(
        "pivot", F.least("own", "other"), F.greatest("own", "other")
    ).alias("tile")
    return block_pairs.select(tile, "doc_id")


def _links(
    tiles: DataFrame, shingle_words: int, threshold: JaccardThreshold
) -> DataFrame:
    """Return edges from each ``node`` to its ``root``, the smallest id connected to it in a tile.

    Tile id collisions are harmless: the colliding tiles are compared as one.
    """

    def compute_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for complete_tiles in _iter_complete_tiles(batches, shingle_words):
            edges = [
                _build_spanning_forest(*zip(*tile), threshold)
                for tile in complete_tiles
            ]
            if edges:
                yield pa.record_batch(list(np.hstack(edges)), names=["node", "root"])

    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile", "doc_id")
    return sorted_tiles.mapInArrow(compute_edges, "node long, root long")


def _iter_complete_tiles(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[list[list]]:
    """Yield the tiles completed by each batch, as lists of (doc_id, shingle set)."""
    tiles: dict[int, list] = {}
    for batch in batches:
        members = zip(
            batch["doc_id"].to_pylist(), shingle_sets(batch["text"], shingle_words)
        )
        for tile_id, member in zip(batch["tile"].to_pylist(), members):
            tiles.setdefault(tile_id, []).append(member)
        yield [tiles.pop(tile_id) for tile_id in list(tiles)[:-1]]
    yield list(tiles.values())


def _build_spanning_forest(
    doc_ids: tuple, sets: tuple, threshold: JaccardThreshold
) -> np.ndarray:
    nodes = np.array(doc_ids)
    sizes = np.array(list(map(len, sets)))
    roots = nodes[
        label_connected_components(
            threshold.is_met(pairwise_intersection_sizes(sets), sizes[:, None] + sizes)
        )
    ]
    return np.stack([nodes, roots])[:, nodes != roots]
