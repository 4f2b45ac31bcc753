"""Run logs as CSV folders and evaluation reports as JSON documents.

Writes are idempotent per batch: each export batch lands in its own partition folder
(``run_id=…/batch=…``) with dynamic partition overwrite, so a restarted export replaces
its own batch instead of appending it twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.functions.joins import join_small
from tickframe.sources.stores import computed_once, path_exists

TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def append_log(df: DataFrame, root: str, kind: str, batch_id: str, columns: list[str] | None = None) -> str:
    """Write one batch of a log under ``root/kind/run_id=…/batch=…`` as CSV with a header.

    The first batch sets the log's column order: ``columns`` when given, else sorted by name
    (``run_id`` is the folder). Later batches are written in that order, whatever theirs is, and
    must have the same columns. Returns the log folder.
    """
    path = os.path.join(root, kind)
    body = [c for c in (columns or sorted(df.columns)) if c != "run_id"]
    if path_exists(df.sparkSession, path) and (header := _header(df.sparkSession, path)):
        if set(header) != set(body):
            raise ValueError(f"{path} has the columns {header}, not {body}")
        body = header
    out = df.select(*body, "run_id").withColumn("batch", F.lit(batch_id))
    (
        out.hint("rebalance", "run_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .option("timestampFormat", TS_FORMAT)
        .partitionBy("run_id", "batch")
        .csv(path)
    )
    return path


def _header(spark: SparkSession, path: str) -> list[str]:
    """Columns of the stored CSV files, in their order."""
    return [c for c in spark.read.option("header", True).csv(path).columns if c not in ("run_id", "batch")]


def read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV log folder back with its declared schema (``run_id`` comes from the folder).

    CSV columns are matched by position, so the header is read first and the declared types are
    laid out in that order. The folder's values are declared as text: run ``0042`` stays ``0042``.
    """
    types = {f.name: f for f in schema.fields}
    folders = [T.StructField(c, T.StringType()) for c in ("run_id", "batch")]
    body = T.StructType([*(types[c] for c in _header(spark, path)), *folders])
    df = (
        spark.read.schema(body)
        .option("header", True)
        .option("timestampFormat", TS_FORMAT)
        .option("basePath", path)
        .csv(path)
    )
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def read_mixed_logs(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Unite the CSV files below ``path/run_id=…/`` by column name, each file read by its own header.

    Files may have different columns in any order. Columns of ``schema`` that a file lacks are NULL, others are
    ignored; a file with only a header adds nothing. Quoted text may hold commas but no line breaks.
    """
    found = spark.read.schema("value string, run_id string").option("basePath", path).text(path).select(
        "run_id", "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
    )
    # A file's first line is the first of its first block; one row per file remains.
    headers = computed_once(found.where("block = 0").groupBy("file").agg(F.min("line").alias("top"), F.min_by("value", "line").alias("header")), "log_headers")
    width = headers.agg(F.max(F.size(F.split("header", ",")))).first()[0] or 1
    cells = lambda text: F.array(*[F.from_csv(text, ", ".join(f"c{i} string" for i in range(width)))[f"c{i}"] for i in range(width)])
    lines = join_small(found, headers.select("file", "header"), ["file"]).where("value <> header AND trim(value) <> ''")
    names = F.transform(cells(F.col("header")), lambda name, i: F.coalesce(F.trim(name), F.concat(F.lit(" "), i.cast("string"))))
    named = lines.select("run_id", F.map_from_arrays(names, cells(F.col("value"))).alias("cells"))
    return named.select(*[
        (F.col("run_id") if f.name == "run_id" else F.try_element_at("cells", F.lit(f.name))).try_cast(f.dataType).alias(f.name) for f in schema.fields
    ])


def import_run_folder(spark: SparkSession, path: str, schema: T.StructType, summary_path: str) -> DataFrame:
    """One row per run and episode of a folder of mixed logs; one JSON summary over all of them goes to ``summary_path``."""
    rows = computed_once(read_mixed_logs(spark, path, schema).dropDuplicates(["run_id", "episode"]), "run_folder")
    summary = rows.agg(
        F.count("*").alias("episodes"), F.avg("pnl").alias("mean_pnl"), F.stddev_samp("pnl").alias("std_pnl"), F.max("pnl").alias("best_pnl"),
        F.min("pnl").alias("worst_pnl"), *[F.avg(c).alias(f"mean_{c}") for c in ("sharpe", "fill_rate", "max_dd")],
    )
    summary.coalesce(1).write.mode("overwrite").json(summary_path)
    return rows


def export_run_logs(
    training_log: DataFrame,
    episode_log: DataFrame,
    root: str,
    batch_id: str,
    training_columns: list[str] | None = None,
    episode_columns: list[str] | None = None,
) -> tuple[str, str]:
    """Append both logs of one export batch; returns the training and episode log folders."""
    return (
        append_log(training_log, root, "training", batch_id, training_columns),
        append_log(episode_log, root, "episodes", batch_id, episode_columns),
    )


DOC_SCHEMA = T.StructType([
    T.StructField("agent", T.StringType()),
    T.StructField("evaluated_at", T.TimestampType()),
    T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("config", T.MapType(T.StringType(), T.StringType())),
])


def evaluation_documents(report: DataFrame, agent_col: str, config: dict[str, str]) -> DataFrame:
    """One document per agent: the numeric report columns as a metrics map (NULLs left out) and the config."""
    numeric = [
        f.name for f in report.schema.fields if f.name != agent_col and isinstance(f.dataType, T.NumericType)
    ]
    metrics = F.map_from_arrays(
        F.array(*[F.lit(c) for c in numeric]), F.array(*[F.col(c).cast("double") for c in numeric])
    )
    cfg = F.create_map(*[x for k, v in sorted(config.items()) for x in (F.lit(k), F.lit(str(v)))])
    return report.select(
        F.col(agent_col).alias("agent"),
        F.current_timestamp().alias("evaluated_at"),
        F.map_filter(metrics, lambda k, v: v.isNotNull()).alias("metrics"),
        cfg.alias("config"),
    )


def write_evaluation_documents(docs: DataFrame, root: str) -> tuple[str, str]:
    """Write one JSON document per agent and a comparison document mapping agent to metrics.

    Documents of an earlier evaluation in ``root`` are replaced. Each lies in a folder named after its agent.
    """
    per_agent = os.path.join(root, "agents")
    named = docs.withColumn("name", F.col("agent")).hint("rebalance", "name")
    named.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("name").json(per_agent)
    comparison = os.path.join(root, "comparison")
    # Built from the stored documents, so the report behind them is computed once.
    docs = read_evaluation_documents(docs.sparkSession, per_agent)
    docs.agg(F.map_from_entries(F.collect_list(F.struct("agent", "metrics"))).alias("agents")).coalesce(1).write.mode(
        "overwrite"
    ).json(comparison)
    return per_agent, comparison


def read_evaluation_documents(spark: SparkSession, per_agent: str) -> DataFrame:
    return spark.read.schema(DOC_SCHEMA).json(per_agent).select(*DOC_SCHEMA.names)


def read_comparison(spark: SparkSession, comparison: str) -> DataFrame:
    """The comparison document as rows of ``agent``, ``metric`` and ``value``."""
    read = spark.read.schema("agents map<string, map<string, double>>").json(comparison)
    agents = read.select(F.explode("agents").alias("agent", "metrics"))
    return agents.select("agent", F.explode("metrics").alias("metric", "value"))
