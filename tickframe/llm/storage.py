"""Reading the corpus tables and keeping intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.session import scratch_path
from tickframe.sources.tables import table_path

BATCH_BYTES = 8_000_000


def read_corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``<root>/<name>.parquet`` with the schema stored in its files."""
    return spark.read.parquet(table_path(root, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the shared checkpoint folder and read back.

    Cuts the lineage: what follows reads finished files, so neither reuse nor a lost executor
    repeats the work before this point.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def limit_batches(spark: SparkSession) -> None:
    """Hand Python workers at most ``BATCH_BYTES`` of rows at a time in this session.

    Whole texts can be long, and each worker, like Spark itself, holds a few batches at once. A limit
    that the session already has stays.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if setting not in spark.conf.getAll:
        spark.conf.set(setting, str(BATCH_BYTES))
