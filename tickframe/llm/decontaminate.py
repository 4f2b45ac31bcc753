"""Benchmark decontamination: documents that contain a benchmark item, exactly or nearly.

A document is compared with an item window by window, where a window has as many words as the item.
Both get a SimHash fingerprint of their word shingles. The fingerprints are cut into blocks, more
blocks than the radius, so two fingerprints within the radius agree on at least one whole block: an
equality join on the blocks finds them all. Candidates are then verified exactly: the weighted Jaccard
similarity of their shingles (weights are counts) must reach the threshold.

A window that reaches it shares at least one shingle with the item, at the same place up to a shift.
Only windows laid over such a shared shingle are fingerprinted; the rest of the corpus leaves after
one scan and one join with the benchmark's shingles.

Items shorter than a shingle are compared as a whole with all word sequences of their length.

Everything is built from Spark SQL functions. Words are runs of letters and digits, lower-cased, so
punctuation, case and line breaks do not hide a leak.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.expressions import let, unused_names
from tickframe.llm.storage import read_corpus_table, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 20


def _shingles(text: Column, length: int = SHINGLE_WORDS) -> Column:
    """Hashes of all ``length``-word shingles of a text, in order; none for shorter texts."""
    spaced = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    return let(F.split(spaced, " "), lambda words: F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - (length - 1), F.lit(0))),
        lambda _, i: F.xxhash64(*[F.get(words, i + k) for k in range(length)]),
    ))


def _simhash(shingles: Column) -> Column:
    """The majority bits of an array of hashes, as an array of 64 booleans."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(63)),
        lambda bit: F.aggregate(shingles, F.lit(0), lambda n, h: n + F.getbit(h, bit).cast("int")) * 2 > F.size(shingles),
    )


def _blocks(bits: Column, radius: int) -> Column:
    """``radius + 1`` keys, one for each block of bits: within the radius at least one is equal."""
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    return F.array(*[F.xxhash64(F.lit(i), F.slice(bits, a + 1, b - a)) for i, (a, b) in enumerate(zip(edges, edges[1:]))])


def _similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two shingle arrays, weights being counts."""
    count = lambda xs, x: F.size(F.filter(xs, lambda y: y == x))
    common = F.aggregate(F.array_distinct(a), F.lit(0), lambda n, x: n + F.least(count(a, x), count(b, x)))
    return common / (F.size(a) + F.size(b) - common)


def _short_leaks(texts: DataFrame, benchmark: DataFrame) -> DataFrame | None:
    """Every place of the items that are shorter than a shingle; None if the benchmark has no such item."""
    by_length = lambda lengths: F.explode(F.array(*[F.struct(F.lit(n).alias("width"), _shingles(F.col("text"), n).alias("shingles")) for n in lengths]))
    worded = benchmark.where("item_id IS NOT NULL").where(F.col("text").rlike(r"[\p{L}\p{N}]"))
    # An item has exactly one shingle of its own length.
    whole = worded.select("item_id", by_length(range(1, SHINGLE_WORDS)).alias("of")).where("size(of.shingles) = 1")
    items = whole.select("item_id", "of.width", F.col("of.shingles")[0].alias("shingle")).distinct()
    lengths = sorted(r["width"] for r in items.select("width").distinct().collect())
    if not lengths:
        return None
    scanned = texts.select("doc_id", "text_key", by_length(lengths).alias("of")).select(
        "doc_id", "text_key", "of.width", F.posexplode("of.shingles").alias("start", "shingle")
    )
    return scanned.join(items, ["width", "shingle"]).select("doc_id", "text_key", "item_id", F.lit(1.0).alias("similarity"), "start")


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, radius: int = RADIUS) -> DataFrame:
    """``doc_id, text_key, item_id, start, similarity``: each item found in each document, at its best place.

    ``start`` counts shingles (words) from 0. ``text_key`` is the XXH64 of the text, for rows that share
    an id. Items of fewer than five words are found where all their words stand in order. Null texts, texts
    without words, and rows without an id match nothing.
    Of equal places the first is given; repeated rows of either table give one row.
    """
    known = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", _shingles(F.col("text")).alias("item"))
    items = stored(known.where("size(item) > 0").select("item_id", "item").distinct(), "benchmark_shingles")
    places = items.select(F.posexplode("item").alias("at", "shingle"), F.size("item").alias("width")).distinct()
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("text_key"), "text")

    scanned = texts.select("doc_id", "text_key", F.posexplode(_shingles(F.col("text"))).alias("pos", "shingle"))
    start = F.greatest(F.col("pos") - F.col("at"), F.lit(0)).alias("start")
    laid = scanned.join(places, "shingle").select("doc_id", "text_key", "width", start)
    starts = stored(laid.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", "width")).alias("places")), "benchmark_places")

    touched = texts.join(starts, ["doc_id", "text_key"]).dropDuplicates(["doc_id", "text_key"])
    windows = touched.select("doc_id", "text_key", F.explode(let(_shingles(F.col("text")), lambda shingles: F.transform(
        "places", lambda at: F.struct(at["start"].alias("start"), at["width"].alias("width"), F.slice(shingles, at["start"] + 1, at["width"]).alias("window"))
    ))).alias("place")).select("doc_id", "text_key", "place.*")
    # Copies of a passage give equal windows, which are compared once.
    found = stored(windows.select("*", F.xxhash64("window").alias("window_key")), "benchmark_windows")
    distinct = found.groupBy("window_key", "width").agg(F.first("window").alias("window"))
    bits = distinct.withColumn("bits", _simhash(F.col("window")))
    item_bits = items.select("item_id", "item", F.size("item").alias("width"), _simhash(F.col("item")).alias("item_bits"))
    candidates = (
        bits.select("*", F.explode(_blocks(F.col("bits"), radius)).alias("block"))
        .join(item_bits.select("*", F.explode(_blocks(F.col("item_bits"), radius)).alias("block")), ["block", "width"])
        .where(F.size(F.filter(F.zip_with("bits", "item_bits", lambda a, b: a != b), lambda x: x)) <= radius)
        .dropDuplicates(["window_key", "width", "item_id"])
    )
    verified = candidates.select("window_key", "width", "item_id", _similarity(F.col("window"), F.col("item")).alias("similarity")).where(
        F.col("similarity") >= similarity
    )
    best = F.max(F.struct("similarity", (-F.col("start")).alias("back")))
    leaks = found.join(verified, ["window_key", "width"]).select("doc_id", "text_key", "item_id", "similarity", "start")
    short = _short_leaks(texts, benchmark)
    return (
        (leaks if short is None else leaks.unionByName(short)).groupBy("doc_id", "text_key", "item_id").agg(best.alias("best"))
        .select("doc_id", "text_key", "item_id", (-F.col("best.back")).alias("start"), "best.similarity")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; rows without an id or text stay."""
    id_name, key_name = unused_names(docs, 2)
    leaks = benchmark_leaks(docs, benchmark).select(F.col("doc_id").alias(id_name), F.col("text_key").alias(key_name)).distinct()
    return docs.join(leaks, (docs["doc_id"] == F.col(id_name)) & (F.xxhash64(docs["text"]) == F.col(key_name)), "left_anti")


def benchmark_leaks_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the similarity of the best matching window."""
    leaks = benchmark_leaks(read_corpus_table(spark, sf_dir, "documents"), read_corpus_table(spark, sf_dir, "benchmark"))
    return leaks.select("doc_id", "item_id", "start", "similarity")
