"""Partitioned Parquet stores: reruns replace whole days, and partition values come back as written."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.session import scratch_path

DAY_KEYS = ["exchange", "symbol", "date"]
# Set on the one row that stands for a stored day which a rerun found to have no rows any more.
EMPTIED = "emptied"


def _status(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath) if fs.exists(hpath) else None


def path_exists(spark: SparkSession, path: str) -> bool:
    return _status(spark, path) is not None


def is_folder(spark: SparkSession, path: str) -> bool:
    status = _status(spark, path)
    return status is not None and status.isDirectory()


def read_store(spark: SparkSession, path: str, keys: Sequence[str] = DAY_KEYS, schema: T.StructType | None = None) -> DataFrame:
    """Rows of a store partitioned by ``keys`` (raises when it is missing).

    Partition columns are declared, dates as dates and the rest as text, so a symbol such as ``0700``
    stays as it is. The other columns follow ``schema``, or the stored files if it is not given.
    """
    schema = schema or spark.read.parquet(path).schema
    body = [f for f in schema.fields if f.name not in keys and f.name != EMPTIED]
    parts = [T.StructField(k, T.DateType() if k.endswith("date") else T.StringType()) for k in keys]
    declared = T.StructType([*body, T.StructField(EMPTIED, T.BooleanType()), *parts])
    return spark.read.schema(declared).parquet(path).filter(F.col(EMPTIED).isNull()).drop(EMPTIED)


def replace_days(
    rows: DataFrame, path: str, covered: DataFrame | None = None, keys: Sequence[str] = DAY_KEYS, sort: Sequence[str] = (),
    spread: bool = True,
) -> None:
    """Write ``rows`` partitioned by ``keys``, replacing everything stored for the dates in ``covered``.

    ``covered`` has a ``date`` column (``rows`` themselves if not given). Dynamic overwrite swaps only
    the partitions that get rows, so a stored partition of a covered date that has none left gets a single
    marker row, which :func:`read_store` leaves out. The rebalance hint lets adaptive execution split a
    hot symbol-day over several writers and merge small ones; ``spread=False`` leaves it out, for rows that
    already lie together by ``keys``, in order and with a bounded number per partition.
    """
    spark = rows.sparkSession
    if path_exists(spark, path):
        dates = (rows if covered is None else covered).select(F.col("date").alias("__date")).distinct()
        old = read_store(spark, path, keys, rows.schema).select(*keys).distinct()
        stale = old.join(dates, F.col("date").eqNullSafe(F.col("__date")), "left_semi")
        rows = rows.unionByName(stale.withColumn(EMPTIED, F.lit(True)), allowMissingColumns=True)
    placed = rows.hint("rebalance", *keys) if spread else rows
    if sort:
        placed = placed.sortWithinPartitions(*sort)
    placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path)


def computed_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the shared checkpoint folder and read back, for results that several steps use."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
