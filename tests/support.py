"""Test helpers for building small inputs and comparing results."""

import math
import re
from datetime import datetime, timezone
from functools import cache

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crowdside.schemas import INPUT_SCHEMAS


def utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def create_df(spark, table, rows):
    """Create a DataFrame from tuples. ``table`` is an input table name or a DDL schema string."""
    schema = StructType.fromDDL(INPUT_SCHEMAS.get(table, table))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@cache
def load(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def run_sql(folder, sql):
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_node_input_columns(df, node_pattern):
    """Return the input columns of each plan node matching ``node_pattern``, e.g. ``Exchange``."""
    execution = df._jdf.queryExecution()
    formatted_plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        execution, "formatted"
    )
    return re.findall(rf"\) {node_pattern}\b.*\nInput (.*)", formatted_plan)


def collect_rows(result):
    """Collect rows as dictionaries, with timezone-aware timestamps."""
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def collect_sorted_values(result, *columns):
    """Collect the given columns as sorted tuples, or as sorted values for a single column."""
    sorted_rows = sorted(
        (tuple(row[name] for name in columns) for row in collect_rows(result)),
        key=_order,
    )
    return [value for (value,) in sorted_rows] if len(columns) == 1 else sorted_rows


def assert_same_rows(result, expected):
    """Assert that the rows match in any order, comparing doubles with a small tolerance."""
    actual = collect_rows(result)
    expected = collect_rows(expected)
    assert len(actual) == len(expected)
    if not actual:
        return
    assert sorted(actual[0]) == sorted(expected[0])
    float_columns = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float)
    }
    columns = sorted(actual[0], key=lambda name: (name in float_columns, name))
    for actual_row, expected_row in zip(
        _sort_rows(actual, columns), _sort_rows(expected, columns)
    ):
        mismatched_columns = [
            name
            for name in columns
            if not _values_match(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ:\n{actual_row}\n{expected_row}"


def _sort_rows(rows, columns):
    return sorted(rows, key=lambda row: _order([row[name] for name in columns]))


def _order(value):
    if isinstance(value, (list, tuple)):
        return (1, [_order(item) for item in value])
    return (0, 0) if value is None else (1, value)


def _values_match(actual, expected):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def count_spark_jobs(spark):
    """Return the number of jobs the session has started so far."""
    return spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()
