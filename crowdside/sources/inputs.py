"""Read Parquet inputs with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdside.functions.binding import literal_map
from crowdside.schemas import INPUT_SCHEMAS, MICRO, MINI

# Product names used on the exchange's pages for the mini and micro index futures.
DEFAULT_PRODUCTS = {"小型臺指期貨": MINI, "微型臺指期貨": MICRO}


def read_input(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet file or folder at ``path`` using the schema of ``table_name``.

    With an explicit schema, Spark reads missing columns as nulls, so a wrong path would silently
    load as empty documents. Raise ``ValueError`` instead if a non-empty input is missing columns.
    """
    df = spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(str(path))
    if df.isEmpty():
        return df
    missing_cols = set(df.columns) - set(spark.read.parquet(str(path)).columns)
    if missing_cols:
        raise ValueError(
            f"{path} is not a {table_name} table: it lacks {', '.join(sorted(missing_cols))}"
        )
    return df


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read an input table from ``<folder>/<table_name>.parquet``."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        f"{folder}/{table_name}.parquet"
    )


def read_documents(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read an input table of raw documents, repartitioning if needed to parse them in parallel."""
    return repartition_for_parsing(read_table(spark, folder, table_name))


def default_products(spark: SparkSession) -> DataFrame:
    """Return the default product lookup table, covering only the products in the report."""
    entries = F.explode(literal_map(DEFAULT_PRODUCTS, "string")).alias(
        "product_name", "product"
    )
    return spark.range(1, numPartitions=1).select(entries)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with ``schema`` that Catalyst can prune from unions and joins."""
    return spark.sql(
        f"SELECT row.* FROM (SELECT cast(null AS struct<{schema}>) AS row) LIMIT 0"
    )


def repartition_for_parsing(documents: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the scan could leave cores idle.

    Markup compresses so well that one small split can take minutes to parse, and a few small
    files may have fewer row groups than splits. A scan that already saturates the cluster is
    returned unchanged, so large inputs are never shuffled.
    """
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    n_partitions = documents.rdd.getNumPartitions()
    if n_partitions < parallelism or (
        n_partitions == parallelism and 0 < len(documents.inputFiles()) < parallelism
    ):
        return documents.repartition(parallelism)
    return documents
