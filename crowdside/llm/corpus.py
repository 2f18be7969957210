"""Shared helpers for corpus operators: adding document columns and staging intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crowdside.functions.binding import with_non_inlined_column
from crowdside.operators.skew import broadcast_rows, join_salted
from crowdside.session import switched_on
from crowdside.sources.scratch import staged

# One row can represent the work for a whole document, so even a key with few rows is salted once
# it exceeds the size of an average task.
HOT_KEY_ROWS = 200

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Stage = Callable[[DataFrame], DataFrame]


def text_or_empty(col_name: str = "text") -> Column:
    """Return a column cast to string, with nulls replaced by the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 replaced by U+FFFD, for character-based code."""
    return F.make_valid_utf8(text_or_empty())


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null id."""
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    return texts.where(F.col("doc_id").isNotNull())


def deterministic_uniform(salt: str, seed: int) -> Column:
    """Return a uniform value in (0, 1) for each ``doc_id``, stable across runs and retries."""
    hash_bits = F.xxhash64(F.lit(salt), F.lit(seed), F.col("doc_id").cast("long"))
    return (F.shiftrightunsigned(hash_bits, 24) + 0.5) / (1 << 40)


def temp_column_name() -> str:
    """Return a unique temporary column name that does not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` to ``docs`` as a column, evaluating the struct only once."""
    temp_col = temp_column_name()
    df = with_non_inlined_column(docs, temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def with_batch_columns(
    docs: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Sequence],
    schema_ddl: str,
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``func`` to Arrow batches of ``input_col``.

    Only ``input_col`` is serialised to Python; the other columns stay in the JVM.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def compute_struct(batch: pa.Array) -> pa.Array:
        return pa.record_batch(list(func(batch)), arrow_schema).to_struct_array()

    return with_struct_fields(docs, F.arrow_udf(compute_struct, schema)(input_col))


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Sequence]], schema_ddl: str
) -> DataFrame:
    """Map each Arrow batch with ``func``, which yields lists of columns matching ``schema_ddl``."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in func(batch):
                yield pa.record_batch(list(columns), arrow_schema)

    return df.mapInArrow(map_partition, schema)


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterator[tuple]],
    schema_ddl: str,
    batch_size: int = 1024,
) -> DataFrame:
    """Apply ``func`` to each partition's row tuples, emitting ``batch_size`` rows at a time."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column_batches = (
            [column.to_pylist() for column in batch.columns] for batch in batches
        )
        results = func(row for columns in column_batches for row in zip(*columns))
        while output_rows := list(islice(results, batch_size)):
            yield pa.record_batch(list(map(list, zip(*output_rows))), arrow_schema)

    return df.mapInArrow(map_partition, schema)


def join_doc_results(
    docs: DataFrame, results: DataFrame, result_size: int | None = None
) -> DataFrame:
    """Left-join ``results``, which has at most one row per ``doc_id``, onto ``docs``.

    If ``result_size``, measured in narrow rows, is small enough, ``results`` is broadcast to avoid
    shuffling the text. Rows with a null id get null results. They bypass the shuffle, which would
    send them all to one partition.
    """
    base_df = docs.drop(*results.drop("doc_id").columns)
    has_id = F.col("doc_id").isNotNull()
    if result_size is not None and result_size <= broadcast_rows(docs):
        return base_df.join(F.broadcast(results), "doc_id", "left")
    joined_df = base_df.where(has_id).join(results, "doc_id", "left")
    return joined_df.unionByName(base_df.where(~has_id), allowMissingColumns=True)


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    *keys: str,
    how: str = "inner",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, salting hot keys to handle skew."""
    return join_salted(df, lookup_df, keys, how, sized_by, HOT_KEY_ROWS)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function that stages a DataFrame by writing it to shared storage and reading it back.

    Staged tables are deleted on exit, so the result must be checkpointed inside the ``with`` block.
    Jobs in the block never reuse each other's shuffle files, so Spark frees them as each job ends.
    """
    with switched_on(spark, _SHUFFLE_CLEANUP_CONF), ExitStack() as exit_stack:
        yield lambda df: exit_stack.enter_context(staged(df))
