"""Helpers that avoid rebuilding or re-evaluating expensive column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Memoizes a function that builds a large expression over fixed column names. Building one takes
# hundreds of Py4J calls, which a streaming query would otherwise repeat for every micro-batch.
cached_expression = cache


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside array lambdas.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_non_inlined_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Like ``withColumn``, but prevent the expression from being inlined into filters and lambdas.

    Catalyst inlines a projected expression into downstream filters and projections, which would
    parse a document once per reference. Generator output is never inlined.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def literal_map(entries: Mapping[str, object], value_type: str) -> Column:
    """Build a map literal from a small dict, sent to the JVM as one string and constant-folded."""
    return F.from_json(
        F.lit(json.dumps(entries, ensure_ascii=False)), f"map<string, {value_type}>"
    )
