"""Shards laid out along a Hilbert curve, so that filters on several columns skip most files.

Each metadata column is quantised at its own quantiles into equally full steps. The steps are the
coordinates of a cell; a Hilbert curve visits all cells, going only from neighbour to neighbour. Rows
sorted by the curve and cut into runs give shards that each cover a small box of the metadata, so the
minima and maxima in the Parquet footers rule most shards out for a filter on any of the columns.

Runs are cut by global rank: partition totals are few and are summed on the driver, ranks within a
partition follow from the sorted order. Rows are shuffled once.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.expressions import unused_names
from tickframe.llm.storage import read_corpus_table
from tickframe.session import scratch_path

SHARDS = 40
# Steps per column, as a power of two.
STEP_BITS = 5
ROW_OVERHEAD_BYTES = 16


def hilbert_index(steps: np.ndarray, bits: int) -> np.ndarray:
    """Position on the curve of points given as rows of ``steps`` (each below ``2 ** bits``)."""
    x = steps.astype(np.int64).T.copy()
    top = 1 << (bits - 1)
    q = top
    while q > 1:  # undo the turns and reflections of each level of the curve
        for i in range(len(x)):
            turned = (x[i] & q) > 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(turned, q - 1, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    q = top
    while q > 1:
        flips ^= np.where((x[-1] & q) > 0, q - 1, 0)
        q >>= 1
    x ^= flips
    out = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            out = out << 1 | (axis >> bit & 1)
    return out


def _text_bounds(docs: DataFrame, name: str, steps: int) -> list[str]:
    """Where the steps of a text column begin, in the order of whole values: about as many rows in each step."""
    ranges = docs.select(name).where(F.col(name).isNotNull()).repartitionByRange(steps, name)
    firsts = ranges.groupBy(F.spark_partition_id().alias("range")).agg(F.min(name).alias("first")).collect()  # at most `steps` rows
    return sorted(r["first"] for r in firsts)


def curve_position(docs: DataFrame, columns: list[str], bits: int = STEP_BITS) -> Column:
    """Hilbert index of each row's cell; the steps of each column are its quantiles over all rows, nulls below."""
    types = dict(docs.dtypes)
    numbers = [c for c in columns if types[c] != "string"]
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    number = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(float("-inf")))
    cuts = docs.agg(F.lit(0), *[F.percentile_approx(number(c), shares) for c in numbers]).first()[1:]
    limits = dict(zip(numbers, cuts))

    def step(c: str) -> Column:
        if types[c] == "string":
            bounds = F.lit(_text_bounds(docs, c, (1 << bits) - 1)).cast("array<string>")
            return F.coalesce(F.size(F.filter(bounds, lambda b: b <= F.col(c))), F.lit(0))
        bounds = F.lit(sorted(set(limits[c] or []))).cast("array<double>")
        return F.size(F.filter(bounds, lambda b: b < number(c)))

    @F.arrow_udf("bigint")
    def position(*steps: pa.Array) -> pa.Array:
        return pa.array(hilbert_index(np.stack([s.to_numpy() for s in steps], 1), bits), pa.int64())

    return position(*[F.when(F.col(c).isNull(), 0).otherwise(step(c)).cast("bigint") for c in columns])


def write_shards(docs: DataFrame, path: str, columns: list[str], shards: int = SHARDS, neighbours: str | None = None) -> None:
    """Write ``docs`` below ``path`` in folders ``shard=0`` to ``shard=<shards - 1>``, with a ``slot`` column.

    Rows are in curve order; the numbers of rows of any two shards differ by one at most, and ``slot``
    counts from 0 within a shard. With fewer rows than shards some shards have no folder. Nulls in
    ``columns`` sort first. Within a cell of the curve, rows with equal values in the column ``neighbours`` (all
    columns, if none is named) stay together. Columns named ``shard`` and ``slot`` are replaced.
    """
    spark = docs.sparkSession
    plain = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    *order, at, rank, part_name, ahead_name = unused_names(docs, 7)
    sorted_by = curve_position(docs, columns), F.xxhash64(*([neighbours] if neighbours else plain)), F.rand(0)
    placed = docs.select(*plain, *(c.alias(name) for c, name in zip(sorted_by, order)))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = placed.repartitionByRange(parts, *order).sortWithinPartitions(*order).select(*plain, F.monotonically_increasing_id().alias(at))
    sorted_path = scratch_path(spark, "curve_order")
    ordered.write.option("compression", "zstd").parquet(sorted_path)
    ordered = spark.read.schema(ordered.schema).parquet(sorted_path)

    # An id holds the partition above 33 bits and the place within it below.
    part, place = F.shiftright(at, 33), F.col(at).bitwiseAND(F.lit((1 << 33) - 1))
    counts = sorted(ordered.groupBy(part.alias("part")).count().collect())
    total = sum(c for _, c in counts)
    ahead = spark.createDataFrame(list(zip([p for p, _ in counts], accumulate([0] + [c for _, c in counts]))), f"{part_name} bigint, {ahead_name} bigint")
    ranked = ordered.join(F.broadcast(ahead), part == F.col(part_name)).withColumn(rank, F.col(ahead_name) + place)
    shard = F.expr(f"{rank} * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    cut = ranked.withColumn("shard", shard.cast("int")).withColumn("slot", F.col(rank) - first)
    cut.select(*plain, "shard", "slot").write.partitionBy("shard").option("compression", "zstd").parquet(path)


def sharding_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to 40 shards by language, source and length, and list what the files hold."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    path = scratch_path(spark, "shards")
    write_shards(docs, path, ["lang", "source", "n_chars"], neighbours="text")
    text = F.coalesce("text", F.lit(""))
    return spark.read.schema("doc_id bigint, text string, slot bigint, shard int").parquet(path).select(
        "doc_id", (F.octet_length(text) + ROW_OVERHEAD_BYTES).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
