"""Landed pages of candle arrays: parse, keep the latest fetched version, merge into a store."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions.time import micros_date
from tickframe.sources.stores import path_exists, read_store

KEY = ["exchange", "symbol", "bar_interval", "open_time"]
CANDLE_COLUMNS = [
    "exchange", "symbol", "bar_interval", "open_time", "open", "high", "low", "close", "volume",
    "close_time", "quote_volume", "trades", "taker_buy_base", "taker_buy_quote", "fetched_at", "page_id",
]

# Positions of the fields in a landed candle array (element 11 is unused).
OPEN_TIME, OPEN, HIGH, LOW, CLOSE, VOLUME, CLOSE_TIME, QUOTE_VOLUME, TRADES, TAKER_BASE, TAKER_QUOTE = range(11)
CANDLE_FIELDS = 12


def _parsed_pages(pages: DataFrame) -> DataFrame:
    # Every element is read as text so quoted and bare numbers both parse.
    return pages.withColumn("__candles", F.from_json("body", "array<array<string>>"))


def rejected_pages(pages: DataFrame) -> DataFrame:
    """Pages whose body is not a JSON array of arrays (an error object, for instance)."""
    parsed = _parsed_pages(pages)
    return parsed.filter(F.col("__candles").isNull()).select(
        "page_id", "exchange", "symbol", "bar_interval", "fetched_at", "body",
        F.lit("body_not_candle_array").alias("reason"),
    )


def _num(arr: F.Column, i: int) -> F.Column:
    """Element ``i`` of a candle array as a double (quoted or bare number), NULL when absent or not numeric."""
    return F.get(arr, i).try_cast("double")


def page_candles(pages: DataFrame) -> DataFrame:
    """Every candle of every page, typed, before deduplication; arrays of another length are no candles."""
    c = F.col("__c")
    exploded = _parsed_pages(pages).select(
        "page_id", "exchange", "symbol", "bar_interval", "fetched_at", F.explode("__candles").alias("__c")
    ).filter(F.size("__c") == CANDLE_FIELDS)
    return exploded.select(
        "exchange",
        "symbol",
        "bar_interval",
        F.timestamp_millis(F.get(c, OPEN_TIME).try_cast("bigint")).alias("open_time"),
        _num(c, OPEN).alias("open"),
        _num(c, HIGH).alias("high"),
        _num(c, LOW).alias("low"),
        _num(c, CLOSE).alias("close"),
        _num(c, VOLUME).alias("volume"),
        F.timestamp_millis(F.get(c, CLOSE_TIME).try_cast("bigint")).alias("close_time"),
        _num(c, QUOTE_VOLUME).alias("quote_volume"),
        F.get(c, TRADES).try_cast("bigint").alias("trades"),
        _num(c, TAKER_BASE).alias("taker_buy_base"),
        _num(c, TAKER_QUOTE).alias("taker_buy_quote"),
        "fetched_at",
        "page_id",
    ).filter(F.col("open_time").isNotNull())


def latest_version(candles: DataFrame) -> DataFrame:
    """One candle per key: the version from the latest fetched page, ties to the larger page id.

    ``max_by`` is an ordinary aggregate, so each task pre-reduces its own rows before the
    shuffle on the candle key.
    """
    payload = [c for c in CANDLE_COLUMNS if c not in KEY]
    best = candles.groupBy(*KEY).agg(
        F.max_by(F.struct(*payload), F.struct("fetched_at", "page_id")).alias("__best")
    )
    return best.select(*KEY, *[F.col(f"__best.{c}").alias(c) for c in payload]).select(*CANDLE_COLUMNS)


def kline_ingest(pages: DataFrame) -> DataFrame:
    """Typed, deduplicated candles from landed pages."""
    return latest_version(page_candles(pages))


def ingest_pages_job(pages: DataFrame, store_root: str) -> DataFrame:
    """Store the typed candles of ``pages`` and the pages that hold none; return the stored candles."""
    candles = kline_ingest(pages)
    table = os.path.join(store_root, "candles")
    candles.write.mode("overwrite").parquet(table)
    rejected_pages(pages).write.mode("overwrite").parquet(os.path.join(store_root, "rejected"))
    return pages.sparkSession.read.schema(candles.schema).parquet(table)


STORE_PARTITIONS = ["exchange", "symbol", "open_date"]


def _with_open_date(candles: DataFrame) -> DataFrame:
    return candles.withColumn("open_date", micros_date(F.unix_micros("open_time")))


def merge_batch_into_store(spark: SparkSession, batch: DataFrame, store_root: str, batch_id: str) -> None:
    """Merge one batch of pages into a candle store partitioned by exchange, symbol and open date.

    Only the partitions the batch touches are read (the semi-join on partition columns
    prunes the rest), merged, staged under ``_staging/<batch_id>`` and then swapped in with
    dynamic partition overwrite. A batch re-applied after a stop finds either the old or
    the already merged partitions and produces the same rows, so it changes nothing.
    """
    table = os.path.join(store_root, "candles")
    incoming = _with_open_date(page_candles(batch))
    touched = incoming.select(*STORE_PARTITIONS).distinct()
    rows = incoming
    if path_exists(spark, table):
        stored = read_store(spark, table, STORE_PARTITIONS, incoming.schema).join(touched, on=STORE_PARTITIONS, how="left_semi")
        rows = stored.select(*CANDLE_COLUMNS, "open_date").unionByName(incoming)
    merged = latest_version(rows.drop("open_date"))
    staging = os.path.join(store_root, "_staging", batch_id)
    _with_open_date(merged).write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging)
    (
        staged.hint("rebalance", *STORE_PARTITIONS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*STORE_PARTITIONS)
        .parquet(table)
    )
    rejected_pages(batch).write.mode("overwrite").parquet(os.path.join(store_root, "rejected", f"batch={batch_id}"))


def read_candle_store(spark: SparkSession, store_root: str) -> DataFrame:
    return read_store(spark, os.path.join(store_root, "candles"), STORE_PARTITIONS).select(*CANDLE_COLUMNS)


def kline_upsert_job(spark: SparkSession, batches: list[tuple[str, DataFrame]], store_root: str) -> DataFrame:
    """Merge ``(batch_id, pages)`` batches in order into the candle store; return the stored table."""
    for batch_id, pages in batches:
        merge_batch_into_store(spark, pages, store_root, batch_id)
    return read_candle_store(spark, store_root)
