"""Importance resampling for selecting documents that resemble a target corpus.

Target and raw text are each modelled as a bag of hashed n-grams. A document's importance weight is
the ratio of its likelihoods under the two models. Adding Gumbel noise to the log weights and taking
the top k samples k documents in proportion to their weights without replacement (Xie et al.,
"Data Selection for Language Models via Importance Resampling", 2023).

The signal from a few unwanted words, such as insults, is easily outweighed by sampling noise in
many harmless ones. The target model therefore backs off to the raw model for features whose counts
do not differ significantly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdside.llm.corpus import (
    with_batch_columns,
    join_doc_results,
    select_texts_with_id,
    deterministic_uniform,
    text_or_empty,
    workspace,
)
from crowdside.llm.totals import aggregate_array
from crowdside.llm.words import (
    TokenizedTexts,
    mix64,
    hash_ngrams,
    concat_ranges,
    segment_sums,
    hash_to_slots,
    tokenize_texts,
)
from crowdside.sources.scratch import checkpoint

# monotonically_increasing_id stores the row number within a partition in the lower 33 bits.
_PARTITION_ID_STRIDE = 1 << 33

# Word prefixes pool the counts of word forms that are individually too rare to be significant.
_STEM_BYTES = (4, 6, 8)


def fit_log_ratios(
    target_df: DataFrame,
    raw_df: DataFrame,
    feature_bits: int = 20,
    min_evidence: float = 6.0,
    min_log_ratio: float = 1.0,
) -> np.ndarray:
    """Return the target-to-raw log probability ratio for each of ``2 ** feature_bits`` hash slots.

    Both models count every n-gram of every row. A slot's log ratio is set to zero unless its
    magnitude exceeds ``min_log_ratio`` and the slot's own rate fits its target count better than
    the raw rate does, by a log-likelihood of more than ``min_evidence``. Setting both to 0 keeps
    every slot's unthresholded ratio, which also ranks good texts relative to each other. If either
    corpus has no text, all log ratios are zero.
    """

    def count_features(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for words in tokenize_texts(batch["text"], _STEM_BYTES):
            for hashes, _ in _extract_features(words):
                np.add.at(counts, hash_to_slots(hashes, feature_bits), 1)

    n_slots = 1 << feature_bits
    target_counts, raw_counts = (
        aggregate_array(
            docs.select(text_or_empty().alias("text")), count_features, n_slots
        )
        for docs in (target_df, raw_df)
    )
    if not (target_counts.any() and raw_counts.any()):
        return np.zeros(n_slots)
    expected = np.maximum(raw_counts, 0.5) * (target_counts.sum() / raw_counts.sum())
    evidence = target_counts * np.log(np.maximum(target_counts, 1) / expected) - (
        target_counts - expected
    )
    log_ratios = np.log((target_counts + 0.5) / (expected + 0.5))
    return np.where(
        (evidence > min_evidence) & (abs(log_ratios) > min_log_ratio), log_ratios, 0
    )


def importance_resample(
    docs: DataFrame,
    log_ratios: np.ndarray,
    k: int,
    window_words: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Add ``log_weight``, ``draw_rank`` (1-based) and ``kept``, true for ``k`` sampled documents.

    A likelihood ratio grows exponentially with length, so each text's is normalized to a length of
    ``window_words`` words. The noise depends only on ``doc_id`` and ``seed``, and ties go to the
    smaller id. Duplicate rows are sampled as one document. A row with no words or a null
    ``doc_id`` has a null weight and rank and is never kept. If fewer than ``k`` documents are
    eligible, all of them are kept.
    """
    feature_bits = len(log_ratios).bit_length() - 1
    log_ratios_bc = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_log_weights(texts: pa.Array) -> list[pa.Array]:
        log_ratio_sums = np.zeros(len(texts))
        lengths = np.zeros(len(texts))
        for words in tokenize_texts(texts, _STEM_BYTES):
            lengths[words.rows] = words.counts
            for hashes, counts in _extract_features(words):
                log_ratio_sums[words.rows] += segment_sums(
                    log_ratios_bc.value[hash_to_slots(hashes, feature_bits)], counts
                )
        return [
            pa.array(
                log_ratio_sums * window_words / np.maximum(lengths, 1),
                mask=lengths == 0,
            )
        ]

    row_weights_df = with_batch_columns(
        select_texts_with_id(docs),
        F.col("text"),
        compute_log_weights,
        "log_weight double",
    )
    doc_weights_df = (
        row_weights_df.groupBy("doc_id")
        .agg(F.max("log_weight").alias("log_weight"))
        .dropna()
    )
    gumbel_noise = -F.log(-F.log(deterministic_uniform("importance", seed)))
    with workspace(docs.sparkSession) as stage:
        sorted_df = stage(doc_weights_df).orderBy(
            (F.col("log_weight") + gumbel_noise).desc(), "doc_id"
        )
        ranked_df = _with_global_rank(sorted_df, "draw_rank")
    is_sampled = F.coalesce(F.col("draw_rank") <= k, F.lit(False))
    return join_doc_results(docs, ranked_df).withColumn("kept", is_sampled)


def _extract_features(words: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hashes and per-text counts of unigrams, stems, adjacent-repeat flags and bigrams."""
    counts = words.counts
    is_repeat = (words.hashes == np.roll(words.hashes, 1)) & (
        concat_ranges(0, counts) > 0
    )
    for hashes in (words.hashes, *words.stems, mix64(is_repeat + np.uint64(1))):
        yield hashes, counts
    yield hash_ngrams(words, 2)


def _with_global_rank(sorted_df: DataFrame, rank_col: str) -> DataFrame:
    """Number sorted rows using partition offsets, avoiding a single-partition window."""
    indexed_df = checkpoint(
        sorted_df.withColumn(rank_col, F.monotonically_increasing_id())
    )
    partition_id = F.floor(F.col(rank_col) / _PARTITION_ID_STRIDE).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    cumulative_sizes = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    offsets = F.from_json(F.lit(str(list(cumulative_sizes))), "array<long>")
    return indexed_df.withColumn(
        rank_col, offsets[partition_id] + F.col(rank_col) % _PARTITION_ID_STRIDE + 1
    )
