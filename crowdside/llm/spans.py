"""Helpers for text findings, represented as zero-based, end-exclusive code point spans."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdside.llm.corpus import with_batch_columns

Span = tuple[str, int, int]
SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"


def filter_spans_by_kind(spans: Column, kinds: Iterable[str]) -> Column:
    """Keep only the spans of the given kinds, preserving span order."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format the spans as a comma-separated string of ``kind:start:end``."""
    items = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(items, ",")


def redact(docs: DataFrame, spans_col: str = "spans") -> DataFrame:
    """Replace the ranges of ``text`` listed in ``spans_col`` with ``[KIND]`` placeholders.

    Overlapping spans are merged into one placeholder, named after the earliest span (the longest
    on ties). Null texts stay null.
    """

    def mask_batch(batch: pa.Array) -> list[list]:
        return [[_mask_spans(**row) for row in batch.to_pylist()]]

    return with_batch_columns(
        docs,
        F.struct("text", F.col(spans_col).alias("spans")),
        mask_batch,
        "text string",
    )


def _mask_spans(text: str | None, spans: list[dict] | None) -> str | None:
    if text is None or not spans:
        return text
    parts, masked_end = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= masked_end:
            parts += text[masked_end : span["start"]], f"[{span['kind'].upper()}]"
        masked_end = max(masked_end, span["end"])
    return "".join(parts) + text[masked_end:]
