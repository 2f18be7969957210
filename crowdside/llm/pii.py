"""Detect personally identifiable information (PII) by bootstrapping from context patterns.

Values with a recognisable format are the seeds. The words around them become lexical patterns,
such as ``reach me at _``. Patterns and the values they match form a bipartite graph and are scored
alternately (Agichtein and Gravano, "Snowball", 2000): a pattern's confidence comes from the scores
of its values, and a value's score from the trusted patterns that match it. This discovers
identifiers in formats that no regex covers, and patterns that never match a seed.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdside.llm.corpus import (
    Stage,
    with_batch_columns,
    join_doc_results,
    select_texts_with_id,
    skew_safe_join,
    map_rows,
    valid_utf8_text,
    temp_column_name,
    workspace,
)
from crowdside.llm.phrases import plain_words, with_occurrences
from crowdside.llm.pii_seeds import (
    find_candidate_spans,
    is_distinctive,
    may_contain_seeds,
    find_seed_spans,
)
from crowdside.llm.spans import SPANS_SCHEMA
from crowdside.sources.scratch import checkpoint

DISCOVERED_KIND = "identifier"

_MENTION_SCHEMA = (
    "doc_id long, start int, end int, is_seed boolean, teaches boolean, value string, "
    "patterns array<string>"
)

# Pattern lengths, in words, for the context before and after a value.
_WORDS_BEFORE, _WORDS_AFTER = (1, 2, 3), (2, 3)


def find_pii(
    docs: DataFrame,
    min_confidence: float = 0.7,
    min_support: int = 3,
    min_specificity: float = 0.02,
    iterations: int | None = None,
) -> DataFrame:
    """Add ``spans``: the seeds from ``pii_seeds``, then ``identifier`` spans sorted by start.

    A phrase becomes a pattern only if it is next to a value in at least the fraction
    ``min_specificity`` of its occurrences, which excludes generic patterns such as ``the _``. A
    pattern counts each distinct value once, so duplicate documents add no support. It is trusted if
    it matches at least ``min_support`` known values and its confidence reaches ``min_confidence``.
    A discovered value is reported wherever it occurs. Bootstrapping runs until an iteration finds
    no new values, or for at most ``iterations`` if given. Confidence decays with each step away
    from the seeds, which limits the expansion.

    Any token other than a plain word can be a value. An ambiguous value, such as a short number, is
    reported only where it matches a trusted pattern, and does not affect pattern confidence.

    A null or empty text has no spans. A row with a null ``doc_id`` gets only its seed spans and is
    excluded from bootstrapping. Use ``spans.redact`` to mask the detected spans.
    """
    texts = select_texts_with_id(docs).withColumn("text", valid_utf8_text())
    temp_col = temp_column_name()
    with workspace(docs.sparkSession) as stage:
        mentions = stage(_extract_mentions(texts))
        edges = stage(
            _build_pattern_edges(
                mentions.where("teaches"), texts, min_support, min_specificity, stage
            )
        )
        seed_values = mentions.where("is_seed").select("value").distinct()
        values, trusted_patterns = _bootstrap(
            edges, seed_values, min_confidence, min_support, iterations, stage
        )
        context_matches = skew_safe_join(
            _explode_patterns(mentions.where("NOT teaches")),
            trusted_patterns,
            "pattern",
        )
        values = stage(
            values.select("value").union(context_matches.select("value")).distinct()
        )
        span_window = Window.partitionBy("doc_id").orderBy("start", F.desc("end"))
        max_previous_end = F.max("end").over(
            span_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        span = F.struct(F.lit(DISCOVERED_KIND).alias("kind"), "start", "end")
        discovered_spans = checkpoint(
            skew_safe_join(
                mentions.where("NOT is_seed").drop("patterns"), values, "value"
            )
            .withColumn("covered", max_previous_end)
            .where(F.col("end") > F.coalesce("covered", F.lit(0)))
            .groupBy("doc_id")
            .agg(F.sort_array(F.collect_set(span)).alias(temp_col))
        )

    def detect_seeds(texts: pa.Array) -> list[list]:
        return [
            [
                find_seed_spans(t) if may_contain_seeds(t) else []
                for t in texts.to_pylist()
            ]
        ]

    joined_df = join_doc_results(
        with_batch_columns(
            docs, valid_utf8_text(), detect_seeds, f"spans {SPANS_SCHEMA}"
        ),
        discovered_spans,
    )
    return joined_df.withColumn(
        "spans", F.concat("spans", F.coalesce(temp_col, F.array()))
    ).drop(temp_col)


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Extract every seed and candidate with its patterns, replacing ``value`` with its hash."""

    def extract(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            extract_patterns = None
            for start, end, *rest in _iter_mention_values(doc_id, text):
                extract_patterns = extract_patterns or _make_pattern_extractor(text)
                yield doc_id, start, end, *rest, extract_patterns(start, end)

    return map_rows(texts, extract, _MENTION_SCHEMA).withColumn(
        "value", F.xxhash64(F.lower("value"))
    )


def _iter_mention_values(
    doc_id: int, text: str
) -> Iterator[tuple[int, int, bool, bool, str]]:
    """Yield ``start``, ``end``, ``is_seed``, ``teaches`` and ``value`` for each mention in a text.

    ``teaches`` marks the mentions that are used to score patterns.
    """
    seeds = find_seed_spans(text) if may_contain_seeds(text) else []
    max_end = 0
    for _, start, end in seeds:
        yield start, end, True, True, text[start:end]
    for start, end in find_candidate_spans(text, seeds):
        if is_distinctive(value := text[start:end]):
            # Count a number once per pattern, not again for each of its digit groups.
            yield start, end, False, end > max_end, value
        else:
            # Key the value by its position so it cannot match other mentions of the same string.
            yield start, end, False, False, f"{doc_id}:{start}:{value}"
        max_end = max(max_end, end)


def _make_pattern_extractor(text: str) -> Callable[[int, int], list[str]]:
    """Return a function that builds a span's patterns from the adjacent words on the same line.

    A pattern length is skipped if the line has too few words for it.
    """
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    is_letter = (code_points > 0x7F) | (
        (code_points.astype(np.uint8) | 0x20) - np.uint8(ord("a")) < 26
    )
    boundaries = np.flatnonzero(np.diff(is_letter, prepend=False, append=False)).data
    starts = boundaries[0::2]
    ends = boundaries[1::2]
    newlines = np.flatnonzero(code_points == 0x0A).data

    @lru_cache(16)
    def get_word(start: int, end: int) -> str:
        return plain_words(text[start:end]).decode()

    def extract_patterns(start: int, end: int) -> list[str]:
        line = bisect_left(newlines, start)
        first = bisect_left(starts, newlines[line - 1]) if line else 0
        last = (
            bisect_left(starts, newlines[line]) if line < len(newlines) else len(starts)
        )
        left_indices = range(first, bisect_left(starts, start))[-max(_WORDS_BEFORE) :]
        right_indices = range(bisect_right(ends, end), last)[: max(_WORDS_AFTER)]
        left = [get_word(starts[i], min(ends[i], start)) for i in left_indices]
        right = [get_word(max(starts[i], end), ends[i]) for i in right_indices]
        patterns = [
            [*left[-n_words:], "_"] for n_words in _WORDS_BEFORE if n_words <= len(left)
        ]
        patterns += [
            ["_", *right[:n_words]] for n_words in _WORDS_AFTER if n_words <= len(right)
        ]
        return list(map(" ".join, patterns))

    return extract_patterns


def _explode_patterns(mentions: DataFrame) -> DataFrame:
    return mentions.select(F.explode("patterns").alias("pattern"), "value")


def _build_pattern_edges(
    mentions: DataFrame,
    texts: DataFrame,
    min_support: int,
    min_specificity: float,
    stage: Stage,
) -> DataFrame:
    """Build the (``pattern``, ``value``) edges for patterns with enough support and specificity."""
    pair_counts = stage(_explode_patterns(mentions).groupBy("pattern", "value").count())
    has_min_support = (F.count("*") >= min_support).alias("is_varied")
    patterns = pair_counts.groupBy("pattern").agg(
        F.sum("count").alias("uses"), has_min_support
    )
    patterns = with_occurrences(patterns.where("is_varied"), "pattern", texts, stage)
    specific_patterns = patterns.where(
        F.col("uses") >= min_specificity * F.col("occurrences")
    )
    return skew_safe_join(pair_counts, specific_patterns, "pattern").select(
        "pattern", "value"
    )


def _bootstrap(
    edges: DataFrame,
    seeds: DataFrame,
    min_confidence: float,
    min_support: int,
    iterations: int | None,
    stage: Stage,
) -> tuple[DataFrame, DataFrame]:
    """Return the seed and discovered values, each with its ``score``, and the trusted patterns."""
    values = seeds = stage(seeds.withColumn("score", F.lit(1.0)))
    n_values = values.count()
    patterns = edges.select("pattern").limit(0)
    for _ in islice(count(), iterations):
        # Smooth with one negative pseudocount so that no pattern reaches a confidence of 1.
        confidence = (F.sum("score") / (F.count("*") + 1)).alias("confidence")
        patterns = (
            skew_safe_join(edges, values, "value", how="left")
            .groupBy("pattern")
            .agg(confidence, F.count("score").alias("support"))
            .where(
                _meets_threshold("confidence", min_confidence)
                & (F.col("support") >= min_support)
            )
        )
        noisy_or_score = (1 - F.product(1 - F.col("confidence"))).alias("score")
        scored_values = (
            skew_safe_join(edges, patterns, "pattern")
            .groupBy("value")
            .agg(noisy_or_score)
        )
        values = stage(
            seeds.union(scored_values)
            .groupBy("value")
            .agg(F.max("score").alias("score"))
        )
        n_previous, n_values = n_values, values.count()
        if n_values == n_previous:
            break
    return values, patterns


def _meets_threshold(col_name: str, threshold: float) -> Column:
    """Compare after rounding, so floating-point summation order does not affect the result."""
    return F.round(col_name, 9) >= threshold
