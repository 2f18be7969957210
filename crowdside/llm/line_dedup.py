"""Corpus-wide removal of exact and near-duplicate lines.

This is an exact set-similarity self-join over all lines:

1. Words are counted over the whole corpus, and each line's words are ordered rarest first.
2. Lines with the same word set are deduplicated, keeping the first, before any other shuffle.
3. ``prefix_filter`` generates earlier candidates, and Jaccard is verified on the actual words.

One verified match is enough to remove a line, so the first pass fetches only a few candidates per
line. The search is then repeated with a higher limit for lines whose candidate list was truncated
and had no match. This keeps the result exact without enumerating all pairs within a large cluster
of near duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdside.functions.binding import let
from crowdside.llm.corpus import (
    Stage,
    with_batch_columns,
    join_doc_results,
    select_texts_with_id,
    skew_safe_join,
    map_batches,
    temp_column_name,
    with_struct_fields,
    workspace,
)
from crowdside.llm.jaccard import JaccardThreshold
from crowdside.llm.prefix_filter import (
    SET_SCHEMA,
    SearchLimits,
    find_candidate_pairs,
    count_postings,
    prefix_lengths,
)
from crowdside.llm.totals import aggregate_array
from crowdside.llm.words import (
    WHITESPACE_CHARS,
    TokenizedTexts,
    counts_to_offsets,
    mix64,
    concat_ranges,
    segment_sums,
    hash_to_slots,
    tokenize_texts,
)
from crowdside.operators.skew import join_broadcast_or_salted
from crowdside.sources.scratch import checkpoint

_LINE_KEY = ["doc_id", "line_no"]
_INITIAL_CANDIDATES = 3

# For size estimates: this many line numbers take about as much space as one narrow row.
_NUMBERS_PER_ROW = 16


def remove_repeated_lines(
    docs: DataFrame,
    similarity: float = 0.8,
    count_bits: int = 22,
    max_postings: int = 200_000,
) -> DataFrame:
    """Remove duplicate lines from ``text``; add ``n_lines`` and ``removed_lines`` (line numbers).

    Lines are split on line feeds and numbered from 0. A line is removed if its word set, with A-Z
    lowercased, has at least this Jaccard ``similarity`` to that of any earlier line, even one that
    is itself removed. Lines are ordered by ``doc_id``, then by line number. Lines without words are
    kept. A null text stays null and has no lines. Rows that share a ``doc_id`` are not deduplicated
    against each other, and a row with a null ``doc_id`` is left unchanged and affects no other row.

    Words are counted in a hash table of ``2 ** count_bits`` slots, and a task processes about
    ``max_postings`` postings at a time. Both affect only speed and memory. Identical word sets are
    detected by a 128-bit digest alone; all other matches are verified on the actual words.
    """
    threshold = JaccardThreshold.of(similarity)
    texts_df = select_texts_with_id(docs)
    removed_col = temp_column_name()
    with workspace(docs.sparkSession) as stage:
        sets_df = stage(_deduplicate_word_sets(texts_df, threshold, count_bits))
        duplicates_df = reduce(
            DataFrame.union,
            _find_near_duplicate_lines(
                sets_df, texts_df, threshold, max_postings, stage
            ),
        )
        removed_df = checkpoint(
            _collect_removed_lines(texts_df, sets_df, duplicates_df).toDF(
                "doc_id", removed_col
            )
        )
    (size_in_rows,) = removed_df.agg(
        F.ceil(F.sum(1 + F.size(removed_col) / _NUMBERS_PER_ROW))
    ).first()
    return with_struct_fields(
        join_doc_results(docs, removed_df, size_in_rows or 0),
        _line_removal_columns(F.col(removed_col)),
    ).drop(removed_col)


def _collect_removed_lines(
    texts_df: DataFrame, sets_df: DataFrame, duplicates_df: DataFrame
) -> DataFrame:
    """Return the line numbers to remove for each affected document.

    A line with words is kept only if it is the first with its word set and not a near duplicate.
    """
    lines_df = sets_df.select(_LINE_KEY).unionByName(
        duplicates_df.toDF("doc_id", "gone"), True
    )
    lines_df = lines_df.unionByName(
        texts_df.select("doc_id", _line_numbers_with_words().alias("worded")), True
    )
    retained = F.array_except(F.collect_list("line_no"), F.collect_list("gone"))
    removed = F.array_except(F.flatten(F.collect_set("worded")), retained).alias(
        "removed"
    )
    return (
        lines_df.repartition("doc_id")
        .groupBy("doc_id")
        .agg(removed)
        .where("size(removed) > 0")
    )


def _find_near_duplicate_lines(
    sets_df: DataFrame,
    texts_df: DataFrame,
    threshold: JaccardThreshold,
    max_postings: int,
    stage: Stage,
) -> Iterator[DataFrame]:
    """Yield the lines of ``sets_df`` that match an earlier line, one DataFrame per search pass."""
    flagged_df = sets_df.withColumn("is_seeking", F.lit(True))
    index_counts = probe_counts = count_postings(sets_df)
    limits = SearchLimits(
        threshold, _INITIAL_CANDIDATES, max_postings, across_shards=False
    )
    while True:
        pairs_df = stage(
            find_candidate_pairs(flagged_df, index_counts, probe_counts, limits)
        )
        is_truncation_marker = (pairs_df.doc_id == pairs_df.other_id) & (
            pairs_df.line_no == pairs_df.other_no
        )
        duplicates_df = stage(
            _verify_candidate_pairs(
                pairs_df.where(~is_truncation_marker), texts_df, threshold, stage
            )
        )
        yield duplicates_df
        unresolved_df = pairs_df.where(is_truncation_marker).join(
            duplicates_df, _LINE_KEY, "anti"
        )
        unresolved_df = stage(
            unresolved_df.select(*_LINE_KEY, F.lit(True).alias("is_seeking"))
        )
        if not (n_unresolved := unresolved_df.count()):
            return
        flagged_df = join_broadcast_or_salted(
            sets_df, unresolved_df, _LINE_KEY, n_unresolved, "left"
        ).fillna(False)
        probe_counts = count_postings(flagged_df.where("is_seeking"))
        # With fewer unresolved lines, each can have more candidates for the same total cost.
        candidate_budget = (
            int(index_counts.sum() // probe_counts.sum()) * _INITIAL_CANDIDATES
        )
        limits = SearchLimits(
            threshold, max(8 * limits.partners, candidate_budget), max_postings, True
        )


def _deduplicate_word_sets(
    texts_df: DataFrame, threshold: JaccardThreshold, count_bits: int
) -> DataFrame:
    """Return the earliest line for each distinct word set, in ``prefix_filter``'s input schema."""

    def count_words(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for words in tokenize_texts(batch["text"]):
            np.add.at(counts, hash_to_slots(words.hashes, count_bits), 1)

    # Any word order is correct if all lines share it, so counts can be quantized to one byte.
    counts = aggregate_array(texts_df.select("text"), count_words, 1 << count_bits)
    quantized_counts = np.minimum(2 * np.log2(counts + 1, dtype=np.float32), 63).astype(
        np.uint8
    )
    quantized_counts_bc = texts_df.sparkSession.sparkContext.broadcast(quantized_counts)

    def extract_line_sets(batch: pa.RecordBatch) -> Iterator[list]:
        for words in tokenize_texts(batch["text"]):
            frequency_levels = quantized_counts_bc.value[
                hash_to_slots(words.hashes, count_bits)
            ]
            yield _build_line_sets(
                batch["doc_id"][words.rows].to_numpy(),
                words,
                frequency_levels,
                threshold,
            )

    lines_df = map_batches(
        texts_df, extract_line_sets, f"digest_1 long, digest_2 long, {SET_SCHEMA}"
    )
    first_line = F.min(F.struct(*lines_df.columns[2:])).alias("first")
    return lines_df.groupBy("digest_1", "digest_2").agg(first_line).select("first.*")


def _build_line_sets(
    doc_ids: np.ndarray,
    words: TokenizedTexts,
    frequency_levels: np.ndarray,
    threshold: JaccardThreshold,
) -> list:
    """Return a 128-bit digest and the ``SET_SCHEMA`` columns for each line that has words."""
    lengths = np.diff(words.line_bounds)
    line_indices = np.flatnonzero(lengths)
    lengths = lengths[line_indices]
    token_line_ids = np.repeat(np.arange(len(line_indices), dtype=np.uint64), lengths)
    tokens = _sort_within_groups(
        token_line_ids << np.uint64(6) | frequency_levels, words.hashes
    )
    is_first = np.ones(len(tokens), bool)
    is_first[1:] = (tokens[1:] != tokens[:-1]) | (
        token_line_ids[1:] != token_line_ids[:-1]
    )
    tokens, sizes = tokens[is_first], segment_sums(is_first.astype(int), lengths)

    starts = counts_to_offsets(sizes)[:-1]
    rehashed = mix64(tokens)
    bit_masks = np.uint64(1) << (rehashed & np.uint64(63))
    high_bits = np.bitwise_xor.reduceat(bit_masks * (rehashed >> np.uint64(63)), starts)
    low_bits = np.bitwise_xor.reduceat(bit_masks, starts) ^ high_bits
    reducers = np.minimum.reduceat, np.maximum.reduceat
    min_max_hashes = [
        reducer(hashes, starts) for hashes in (tokens, rehashed) for reducer in reducers
    ]
    prefix_sizes = prefix_lengths(sizes, threshold)
    prefix_keys = tokens[concat_ranges(starts, prefix_sizes)].astype("<u4")
    offsets = prefix_keys.itemsize * counts_to_offsets(prefix_sizes).astype(np.int32)
    text_indices = np.searchsorted(words.text_lines, line_indices, "right") - 1
    return [
        segment_sums(tokens, sizes).view(np.int64),
        segment_sums(rehashed, sizes).view(np.int64),
        doc_ids[text_indices],
        (line_indices - words.text_lines[text_indices]).astype(np.int32),
        sizes.astype(np.int32),
        low_bits.view(np.int64),
        high_bits.view(np.int64),
        np.column_stack(min_max_hashes).astype(np.uint8).view(np.int32).ravel(),
        pa.Array.from_buffers(
            pa.binary(),
            len(line_indices),
            [None, *map(pa.py_buffer, (offsets, prefix_keys))],
        ),
    ]


def _sort_within_groups(groups: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return ``hashes`` sorted by group, then by value.

    Sorting a single packed (group, hash prefix, index) integer is several times faster than a
    two-key sort, which is used only as a fallback when hash prefixes collide.
    """
    index_bits = len(hashes).bit_length()
    group_bits = int(groups.max(initial=1)).bit_length()
    packed = (
        (groups << 64 - group_bits | hashes >> group_bits) >> index_bits << index_bits
    )
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    sorted_hashes = hashes[packed.view(np.int64) & (1 << index_bits) - 1]
    prefixes = packed >> index_bits
    if np.any(
        (prefixes[1:] == prefixes[:-1]) & (sorted_hashes[1:] != sorted_hashes[:-1])
    ):
        return hashes[np.lexsort((hashes, groups))]
    return sorted_hashes


def _verify_candidate_pairs(
    pairs_df: DataFrame, texts_df: DataFrame, threshold: JaccardThreshold, stage: Stage
) -> DataFrame:
    """Return the keys of lines that meet the threshold with at least one of their candidates."""
    line_keys_df = (
        pairs_df.select(_LINE_KEY)
        .union(pairs_df.select("other_id", "other_no"))
        .distinct()
    )
    keys_by_doc_df = line_keys_df.groupBy("doc_id").agg(
        F.collect_list("line_no").alias("numbers")
    )

    def select_lines(lines: Column) -> Column:
        return F.transform(
            "numbers", lambda line_no: F.struct(line_no, F.get(lines, line_no))
        )

    def is_similar(line_pairs: pa.Array) -> list[list[bool]]:
        sides = (line_pairs.field(name).to_pylist() for name in ("line", "other_line"))
        set_pairs = zip(
            *((set(line.encode().lower().split()) for line in side) for side in sides)
        )
        return [
            [
                threshold.is_met(len(left & right), len(left) + len(right))
                for left, right in set_pairs
            ]
        ]

    lines_df = stage(
        join_broadcast_or_salted(
            texts_df, keys_by_doc_df, ["doc_id"], line_keys_df.count()
        )
        .select(
            "doc_id",
            F.inline(let(F.split("text", "\n"), select_lines)).alias("line_no", "line"),
        )
        .dropna()
        .distinct()
    )
    other_lines_df = lines_df.toDF("other_id", "other_no", "other_line")
    joined_df = skew_safe_join(pairs_df, other_lines_df, "other_id", "other_no")
    joined_df = skew_safe_join(joined_df, lines_df, *_LINE_KEY, sized_by=pairs_df)
    compared_df = with_batch_columns(
        joined_df, F.struct("line", "other_line"), is_similar, "is_similar boolean"
    )
    return compared_df.where("is_similar").select(_LINE_KEY).distinct()


def _line_numbers_with_words() -> Column:
    """Return the numbers of the non-blank lines of ``text``."""

    def line_no_if_non_blank(line: Column, line_no: Column) -> Column:
        return F.when(line.rlike(f"[^{WHITESPACE_CHARS}]"), line_no)

    return F.array_compact(F.transform(F.split("text", "\n"), line_no_if_non_blank))


def _line_removal_columns(removed: Column) -> Column:
    """Build a struct of the output columns, given the line numbers to remove (null for none)."""

    def remove_lines(lines: Column) -> Column:
        def build_result(text: Column, removed_lines: Column) -> Column:
            n_lines = F.size(lines).alias("n_lines")
            return F.struct(
                text.alias("text"), n_lines, removed_lines.alias("removed_lines")
            )

        line_numbers = F.transform(lines, lambda _, line_no: line_no)
        retained_lines = F.transform(
            F.array_except(line_numbers, removed), lambda line_no: lines[line_no]
        )
        deduplicated = build_result(
            F.array_join(retained_lines, "\n"), F.array_intersect(line_numbers, removed)
        )
        unchanged = build_result(
            F.col("text").cast("string"), F.array().cast("array<int>")
        )
        return F.when(removed.isNull() | F.col("text").isNull(), unchanged).otherwise(
            deduplicated
        )

    return let(F.coalesce(F.split("text", "\n"), F.array()), remove_lines)
