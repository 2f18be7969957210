"""Main-text extraction from web pages, using a wrapper (page template) inferred for each host.

Pages are read twice and are never shuffled as long as the wrappers are small enough to broadcast.
First, each task pre-aggregates its pages into one wrapper per host and shape. A tree aggregation
merges each host's shapes in hash order, which spreads large hosts over many tasks and makes the
result independent of the input partitioning. Then each page is matched against its host's wrapper.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdside.llm.article_slots import ArticleSlots
from crowdside.llm.corpus import (
    HOT_KEY_ROWS,
    with_batch_columns,
    map_rows,
    temp_column_name,
    text_or_empty,
)
from crowdside.llm.page_tokens import Page
from crowdside.llm.wrappers import (
    Wrapper,
    expression,
    generalise,
    match,
    serialize_wrapper,
    shape_of,
    deserialize_wrapper,
    induce_page_wrapper,
)
from crowdside.operators.skew import join_salted
from crowdside.sources.scratch import checkpoint

# Bits dropped from the shape hash at each level of the tree aggregation: a host's shapes are
# merged into 4,096 groups, then 64, then one.
_LEVEL_BITS = (51, 6, 6)

# Maximum wrappers cached per task before the least recently used one is flushed or evicted.
_MAX_WRAPPERS_IN_MEMORY = 512

_SHAPE_SCHEMA = "host string, shape long, wrapper binary"


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return one row per ``host`` in ``pages`` (url, html), with a ``wrapper`` all its pages match.

    ``n_pages`` is the host's page count, and ``expression`` is the wrapper in human-readable form.
    """

    def pre_aggregate(rows: Iterator[tuple]) -> Iterator[tuple]:
        cache: dict[tuple[str, tuple], Wrapper] = {}
        for host, html in rows:
            page_wrapper = induce_page_wrapper(Page(html))
            key = host, shape_of(page_wrapper)
            cache[key] = (
                generalise(cache.pop(key), page_wrapper)
                if key in cache
                else page_wrapper
            )
            if len(cache) > _MAX_WRAPPERS_IN_MEMORY:
                lru_key = next(iter(cache))
                yield _build_shape_row(*lru_key, cache.pop(lru_key))
        yield from (_build_shape_row(*key, wrapper) for key, wrapper in cache.items())

    def merge_wrappers(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(rows, itemgetter(0, 1)):
            shape_runs = (
                (deserialize_wrapper(row[3]) for row in run)
                for _, run in groupby(group, itemgetter(2))
            )
            yield *key, serialize_wrapper(
                reduce(generalise, (reduce(generalise, run) for run in shape_runs))
            )

    def summarize_wrappers(serialized: pa.Array) -> list[list]:
        wrappers = (deserialize_wrapper(wrapper.as_py()) for wrapper in serialized)
        return list(
            map(list, zip(*((w.evidence.times, expression(w)) for w in wrappers)))
        )

    host_pages_df = pages.select(
        _extract_host().alias("host"), _valid_utf8_html().alias("html")
    ).where("host != ''")
    shapes_df = map_rows(host_pages_df, pre_aggregate, _SHAPE_SCHEMA)
    for bits in _LEVEL_BITS:
        group = F.shiftright("shape", bits).alias("group")
        partitioned_df = shapes_df.select(
            "host", group, "shape", "wrapper"
        ).repartition("host", "group")
        shapes_df = map_rows(
            partitioned_df.sortWithinPartitions("host", "shape"),
            merge_wrappers,
            _SHAPE_SCHEMA,
        )
    return with_batch_columns(
        shapes_df.drop("shape"),
        F.col("wrapper"),
        summarize_wrappers,
        "n_pages long, expression string",
    )


def extract_main_text(
    pages: DataFrame, wrappers: DataFrame | None = None, broadcast_bytes: int = 64 << 20
) -> DataFrame:
    """Add ``text``, the article extracted from the full ``html``, and a ``fits_wrapper`` flag.

    Character references are decoded, whitespace within a block collapses to one space, and blocks
    are joined in page order with a blank line. One ``<br>`` counts as whitespace, and two end a
    block. Null or empty markup and pages without an article produce an empty string.

    ``wrappers`` may be a saved result of ``infer_wrappers``; by default they are inferred from
    ``pages``. If a page does not match its host's wrapper, the wrapper is first generalised to fit
    it. If the ``url`` is null or its host is missing or unknown, a wrapper is induced from the page
    alone. Duplicate rows and page copies each get their text, and ties between candidate bodies go
    to the first. Other columns pass through. If the wrappers exceed ``broadcast_bytes`` in total,
    a shuffle join with salting for skewed hosts replaces the broadcast join.
    """
    wrappers_df = (infer_wrappers(pages) if wrappers is None else wrappers).select(
        "host", "wrapper"
    )
    wrappers_df = checkpoint(wrappers_df) if wrappers is None else wrappers_df
    n_bytes = wrappers_df.agg(
        F.sum(F.octet_length("host") + F.octet_length("wrapper"))
    ).first()[0]
    keyed_df = pages.select(F.struct("*").alias("page"), _extract_host().alias("host"))
    if (n_bytes or 0) <= broadcast_bytes:
        joined_df = keyed_df.join(F.broadcast(wrappers_df), "host", "left")
    else:
        salt_key = F.col("page").cast("string")
        joined_df = join_salted(
            keyed_df,
            wrappers_df,
            ["host"],
            "left",
            hot_rows=HOT_KEY_ROWS,
            salt_by=salt_key,
        )

    def extract_batch(batch: pa.Array) -> list[list]:
        @lru_cache(_MAX_WRAPPERS_IN_MEMORY)
        def load_wrapper(serialized: bytes) -> tuple[Wrapper, ArticleSlots]:
            return (wrapper := deserialize_wrapper(serialized)), ArticleSlots(wrapper)

        texts, fits_wrapper = [], []
        for html, serialized in zip(
            *(column.to_pylist() for column in batch.flatten())
        ):
            page = Page(html)
            wrapper, slots = load_wrapper(serialized) if serialized else (None, None)
            match_result = match(wrapper, page.root) if serialized else None
            fits_wrapper.append(match_result is not None)
            if match_result is None:
                wrapper = (
                    generalise(wrapper, induce_page_wrapper(page))
                    if serialized
                    else induce_page_wrapper(page)
                )
                slots, match_result = ArticleSlots(wrapper), match(wrapper, page.root)
            texts.append(
                "\n\n".join(
                    page.texts[block] for block in slots.chosen_from(match_result)
                )
            )
        return [texts, fits_wrapper]

    wrapper_col = temp_column_name()
    with_wrapper_df = joined_df.select("page.*", F.col("wrapper").alias(wrapper_col))
    inputs = F.struct(_valid_utf8_html().alias("html"), wrapper_col)
    return with_batch_columns(
        with_wrapper_df, inputs, extract_batch, "text string, fits_wrapper boolean"
    ).drop(wrapper_col)


def _extract_host() -> Column:
    authority_pattern = r"\A\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#\s]*)"
    return F.lower(F.regexp_extract(text_or_empty("url"), authority_pattern, 1))


def _valid_utf8_html() -> Column:
    return F.make_valid_utf8(text_or_empty("html"))


def _build_shape_row(
    host: str, shape: tuple, wrapper: Wrapper
) -> tuple[str, int, bytes]:
    return host, xxhash.xxh3_64_intdigest(ascii(shape)) >> 1, serialize_wrapper(wrapper)
