"""Approximate nearest-neighbour search for markets with similar retail position changes.

Markets are sorted by a locality-sensitive hash (LSH) and split into cells, and each cell is
compared exactly with one matrix multiplication. The initial orderings use the signs of random
projections (Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002). Later
passes add orderings that group markets with a common neighbour, since a neighbour of a neighbour
is often a neighbour too (Dong et al., "Efficient k-Nearest Neighbor Graph Construction", 2011).
No model is trained, and the cell size does not depend on how many markets are similar.

The number of passes depends on the data. Exact neighbours are computed once for a small sample of
markets, and the search expands until it reaches the target recall on that sample.
"""

from __future__ import annotations

import itertools
import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdside.models.vectors import sparse_vector, to_matrix
from crowdside.operators.series import compute_daily_changes
from crowdside.schemas import MINI
from crowdside.sources.scratch import checkpoint

_log = logging.getLogger(__name__)

_RECALL_SAMPLE_MARKETS = 256
_MAX_CELL_SIZE = 2048
_ROWS_PER_TASK = 16 * _MAX_CELL_SIZE
_INITIAL_ORDERINGS = 4
_SIGNATURE_BITS = 32
_PAIRS_SCHEMA = "market_id bigint, neighbour_id bigint, similarity double"


def approx_similar_markets(
    positions: DataFrame, k: int = 5, recall: float = 0.9, cell_size: int = 32
) -> DataFrame:
    """Return each market's ``k`` nearest neighbours by cosine similarity of daily mini changes.

    Similarities are exact; ``recall`` is the target fraction of true nearest neighbours found.
    Cells start at ``cell_size`` markets, and each further pass compares twice as many pairs.
    Markets whose position never changes have a zero vector and are excluded.
    """
    if not 0 <= recall <= 1:
        raise ValueError(f"recall must be between 0 and 1, not {recall}")
    changes = compute_daily_changes(positions.where(F.col("product") == MINI))
    vector = sparse_vector(F.col("day_no"), F.col("retail_change")).alias("vector")
    markets = checkpoint(changes.groupBy("market_id").agg(vector))
    n_markets, last_day = markets.agg(
        F.count("*"), F.max(F.array_max("vector.days"))
    ).first()
    n_dims = (last_day or 0) + 1
    n_orderings = _INITIAL_ORDERINGS
    cell_size = max(cell_size, k + 1)
    thresholds = _sample_similarity_thresholds(markets, n_dims, k)
    top_k = None

    for iteration in itertools.count():
        keys = F.posexplode(_lsh_signatures(n_dims, n_orderings, iteration)).alias(
            "order", "key"
        )
        keyed_markets = markets.select("*", keys)
        if top_k is not None:
            keyed_markets = keyed_markets.union(
                _key_by_neighbour_minhash(markets, top_k, n_orderings, iteration)
            )
        n_rows = n_markets * n_orderings * (1 if top_k is None else 2)
        candidates = _search_within_cells(keyed_markets, n_rows, cell_size, n_dims, k)
        if top_k is not None:
            candidates = candidates.union(top_k.drop("neighbour_rank"))
        top_k = checkpoint(_top_k_neighbours(candidates, k))

        n_found, measured_recall = _measure_size_and_recall(top_k, thresholds)
        _log.info(
            "compared some %d pairs; recall %.3f", n_rows * cell_size, measured_recall
        )
        if measured_recall >= recall and n_found == n_markets * min(k, n_markets - 1):
            return top_k.select(
                "market_id", "neighbour_rank", "neighbour_id", "similarity"
            )
        if cell_size < _MAX_CELL_SIZE:
            cell_size *= 2
        else:
            n_orderings *= 2


def _sample_similarity_thresholds(markets: DataFrame, n_dims: int, k: int) -> DataFrame:
    """Return the similarity of each sampled market's true ``k``-th neighbour as ``bar``."""
    sample = (
        markets.orderBy(F.xxhash64("market_id")).limit(_RECALL_SAMPLE_MARKETS).toArrow()
    )

    def compare_with_sample(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for cell in _iter_cells(batches, _MAX_CELL_SIZE):
            yield _find_nearest_neighbours(sample, cell, n_dims, k)

    exact_neighbours = _top_k_neighbours(
        markets.mapInArrow(compare_with_sample, _PAIRS_SCHEMA), k
    )
    return checkpoint(
        exact_neighbours.groupBy("market_id").agg(F.min("similarity").alias("bar"))
    )


def _measure_size_and_recall(
    top_k: DataFrame, thresholds: DataFrame
) -> tuple[int, float]:
    is_true_neighbour = (F.col("similarity") >= F.col("bar") - 1e-9).cast("int")
    with_thresholds = top_k.join(F.broadcast(thresholds), "market_id", "left")
    return with_thresholds.agg(
        F.count("*"), F.coalesce(F.avg(is_true_neighbour), F.lit(1.0))
    ).first()


def _lsh_signatures(n_dims: int, n_orderings: int, seed: int) -> Column:
    """Return one random-hyperplane signature of ``vector`` per ordering, packed into an integer."""

    @F.arrow_udf("array<bigint>")
    def compute_signatures(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors, n_dims)
        rng = np.random.default_rng(seed)
        sign_bits = (
            matrix @ rng.standard_normal((n_dims, _SIGNATURE_BITS)) > 0
            for _ in range(n_orderings)
        )
        keys = np.column_stack(
            [bits @ (1 << np.arange(_SIGNATURE_BITS)) for bits in sign_bits]
        )
        return pa.array(list(keys), pa.list_(pa.int64()))

    return compute_signatures("vector")


def _key_by_neighbour_minhash(
    markets: DataFrame, top_k: DataFrame, n_orderings: int, seed: int
) -> DataFrame:
    """Key each market by the MinHash of its own id and its current neighbours' ids."""

    def minhash(order: Column) -> Column:
        neighbourhood = F.array_append("neighbours", F.col("market_id"))
        return F.array_min(
            F.transform(
                neighbourhood,
                lambda market_id: F.xxhash64(market_id, order, F.lit(seed)),
            )
        )

    keys = F.transform(
        F.sequence(F.lit(-n_orderings), F.lit(-1)),
        lambda order: F.struct(order, minhash(order)),
    )
    neighbours = top_k.groupBy("market_id").agg(
        F.collect_list("neighbour_id").alias("neighbours")
    )
    return markets.join(neighbours, "market_id").select(
        "market_id", "vector", F.inline(keys)
    )


def _search_within_cells(
    keyed_markets: DataFrame, n_rows: int, cell_size: int, n_dims: int, k: int
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _iter_cells(batches, cell_size):
            yield _find_nearest_neighbours(cell, cell, n_dims, k)

    sort_keys = ("order", "key", F.xxhash64("order", "key", "market_id"))
    partitioned = keyed_markets.repartitionByRange(
        max(1, math.ceil(n_rows / _ROWS_PER_TASK)), *sort_keys
    )
    return partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        search_partition, _PAIRS_SCHEMA
    )


def _iter_cells(
    batches: Iterator[pa.RecordBatch], cell_size: int
) -> Iterator[pa.Table]:
    """Yield chunks of ``cell_size`` rows, deduplicated and sorted by market id.

    The last chunk also includes any remaining rows.
    """

    def deduplicate_markets(rows: pa.Table) -> pa.Table:
        return rows.take(np.unique(np.asarray(rows["market_id"]), return_index=True)[1])

    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [*(buffer.to_batches() if buffer else ()), batch]
        )
        while len(buffer) >= 2 * cell_size:
            yield deduplicate_markets(buffer[:cell_size])
            buffer = buffer[cell_size:]
    if buffer:
        yield deduplicate_markets(buffer)


def _to_unit_vectors(vectors: pa.ChunkedArray, n_dims: int) -> np.ndarray:
    matrix = to_matrix(vectors, n_dims)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_nearest_neighbours(
    queries: pa.Table, candidates: pa.Table, n_dims: int, k: int
) -> pa.RecordBatch:
    """Return the ``k`` most similar candidates for each query market, excluding self-matches."""
    query_ids = np.asarray(queries["market_id"])
    candidate_ids = np.asarray(candidates["market_id"])
    query_vectors, candidate_vectors = (
        _to_unit_vectors(table["vector"], n_dims) for table in (queries, candidates)
    )
    # Round off floating-point noise so that equal cosines compare equal across cells.
    similarity = np.round(query_vectors @ candidate_vectors.T, 12)
    similarity[np.equal.outer(query_ids, candidate_ids)] = -np.inf
    top_indices = np.empty((min(k, len(candidates)), len(queries)), dtype=np.int64)
    scores = np.empty(top_indices.shape)
    for rank in range(len(top_indices)):
        best_index = np.arange(len(queries)), similarity.argmax(axis=1)
        top_indices[rank], scores[rank] = best_index[1], similarity[best_index]
        similarity[best_index] = -np.inf
    is_valid = np.isfinite(scores)
    return pa.record_batch(
        {
            "market_id": query_ids[is_valid.nonzero()[1]],
            "neighbour_id": candidate_ids[top_indices[is_valid]],
            "similarity": scores[is_valid],
        }
    )


def _top_k_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    distinct_pairs = pairs.dropDuplicates(["market_id", "neighbour_id"])
    similarity_window = Window.partitionBy("market_id").orderBy(
        F.desc("similarity"), "neighbour_id"
    )
    ranked = distinct_pairs.withColumn(
        "neighbour_rank", F.row_number().over(similarity_window)
    )
    return ranked.where(F.col("neighbour_rank") <= k)
