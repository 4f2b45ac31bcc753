"""Near-duplicate documents by SimHash fingerprints and deletion variants.

Every text gets a 64-bit fingerprint: the majority bits of its word shingles' hashes. Two
fingerprints are linked when at most ``distance`` bits differ. To find all such pairs without
comparing everything, the 64 bits are cut into ``distance // 2 + 1`` segments, few enough bits
per segment that of any linked pair at least one segment differs in at most one bit. Masking out
one bit of that segment at a time (a wildcard) gives index keys on which every linked pair meets;
rows that share a key are then verified on all 64 bits.

Exact copies share a fingerprint and are collapsed before anything is compared. Rows that share a
key are linked as a forest, never as all pairs. Keys with very many fingerprints are split further
on the bits outside the segment, again so that no linked pair is missed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.llm.components import connected_components
from tickframe.llm.expressions import unused_names
from tickframe.llm.storage import limit_batches, read_corpus_table, stored

SHINGLE_WORDS = 4
DISTANCE = 4
HASH_SEED = 42
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
ASCII_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
# Keys with more fingerprints than this are split on further bits.
BUSY_KEY = 1024
# Up to this many fingerprints per key are compared in whole-column steps.
SMALL_GROUP = 32
# Links handed back to Spark at a time.
LINKS_PER_BATCH = 50_000
# A hash has 64 bits; counting in bytes is safe for this many hashes at a time.
_BYTE_SUM = 255


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one text (unsigned); 0 for null or for a text without words."""
    data = (text or "").encode("utf-8", "surrogatepass").translate(ASCII_LOWER)
    words = WORD.findall(data)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:n].tolist(), ends[-n:].tolist())
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), "<u8", n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, _BYTE_SUM * 256):
        bits = np.unpackbits(hashes[i : i + _BYTE_SUM * 256].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        whole = len(bits) - len(bits) % _BYTE_SUM
        ones += np.add.reduce(bits[:whole].reshape(-1, _BYTE_SUM, 64), axis=1, dtype=np.uint8).sum(0, dtype=np.int64)
        ones += np.add.reduce(bits[whole:], axis=0, dtype=np.uint8)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a (signed) bigint."""

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = np.fromiter((simhash(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return fingerprints(text)


def _cut(bits: list[int], parts: int) -> list[list[int]]:
    """``bits`` in ``parts`` runs of nearly equal length."""
    edges = [len(bits) * i // parts for i in range(parts + 1)]
    return [bits[a:b] for a, b in zip(edges, edges[1:])]


def _mask(bits: list[int]) -> int:
    """A signed 64-bit mask with these bits set."""
    mask = sum(1 << b for b in bits)
    return mask - (1 << 64) if mask >> 63 else mask


def _root(parent: dict[int, int], x: int) -> int:
    while (up := parent.setdefault(x, x)) != x:
        parent[x] = parent.setdefault(up, up)
        x = up
    return x


def _group_links(values: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is connected in one large group: every value is reached at most once."""
    rest, queue = values, []
    while len(rest):
        if not queue:
            queue, rest = [rest[0]], rest[1:]
        pivot = queue.pop()
        near = np.bitwise_count((rest ^ pivot).view(np.uint64)) <= distance
        if near.any():
            found = rest[near]
            yield np.full(len(found), pivot), found
            queue.extend(found)
            rest = rest[~near]


def _linked(keys: np.ndarray, values: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Verified links between values whose (sorted) keys are equal."""
    edges = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
    sizes = np.diff(edges)
    for i in np.flatnonzero(sizes > SMALL_GROUP):
        yield from _group_links(values[edges[i] : edges[i + 1]], distance)
    small = np.repeat(sizes <= SMALL_GROUP, sizes)
    keys, values = keys[small], values[small]
    for lag in range(1, SMALL_GROUP):
        same = np.flatnonzero(keys[lag:] == keys[:-lag])
        if not len(same):
            break
        a, b = values[same], values[same + lag]
        near = np.bitwise_count((a ^ b).view(np.uint64)) <= distance
        yield a[near], b[near]


def _forest(batches: Iterator[pa.RecordBatch], distance: int, to_smallest: bool) -> Iterator[pa.RecordBatch]:
    """Link a partition's fingerprints, sorted by key, leaving out links that close a circle.

    The links are close pairs or, with ``to_smallest``, lead from each value to the smallest it is joined with here.
    """
    parent: dict[int, int] = {}
    keys, values = np.empty(0, np.int64), np.empty(0, np.int64)

    def joined(k: np.ndarray, v: np.ndarray) -> Iterator[tuple[int, int]]:
        for a, b in _linked(k, v, distance):
            for x, y in zip(a.tolist(), b.tolist()):
                p, q = _root(parent, x), _root(parent, y)
                if p != q:
                    parent[max(p, q)] = min(p, q)
                    yield x, y

    def pairs() -> Iterator[tuple[int, int]]:
        nonlocal keys, values
        for batch in batches:
            keys = np.concatenate((keys, batch.column(0).to_numpy()))
            values = np.concatenate((values, batch.column(1).to_numpy()))
            if len(keys) and keys[0] != keys[-1]:
                last = np.searchsorted(keys, keys[-1])  # the last key may go on in the next batch
                yield from joined(keys[:last], values[:last])
                keys, values = keys[last:], values[last:]
        if len(keys):
            yield from joined(keys, values)

    links = pairs()
    if to_smallest:
        for _ in links:
            pass
        links = ((x, _root(parent, x)) for x in list(parent))
    while some := list(islice(links, LINKS_PER_BATCH)):
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*some)], ["node", "low"])


def fingerprint_links(fingerprints: DataFrame, distance: int = DISTANCE, to_smallest: bool = False) -> DataFrame:
    """Links ``node, low`` that connect all fingerprints within ``distance`` bits of each other.

    ``fingerprints`` has one bigint column. Chains of the returned links join exactly the values
    that chains of pairs within ``distance`` bits join; not every such pair is listed itself. Each link is
    such a pair, unless ``to_smallest`` asks for shorter chains: links to the smallest value that a task joined.
    """
    value = F.col("value")
    distinct = fingerprints.toDF("value").where(value.isNotNull()).distinct()
    segments = _cut(list(range(64)), distance // 2 + 1)
    variants = [(s, _mask([b for b in bits if b != wild])) for s, bits in enumerate(segments) for wild in bits]
    # The last six bits of a key name its segment.
    keys = F.array(*[
        F.xxhash64(F.lit(i), value.bitwiseAND(F.lit(m))).bitwiseAND(F.lit(~63)).bitwiseOR(F.lit(s)) for i, (s, m) in enumerate(variants)
    ])
    indexed = distinct.select(F.explode(keys).alias("key"), value)
    shared = indexed.withColumn("rows", F.count("*").over(Window.partitionBy("key"))).where("rows > 1")

    # Of the bits outside the shared segment at most `distance` differ, so one of distance + 1 parts is equal.
    split = None
    for s, bits in enumerate(segments):
        outside = _cut([b for b in range(64) if b not in bits], distance + 1)
        finer = F.array(*[F.xxhash64("key", F.lit(i), value.bitwiseAND(F.lit(_mask(p)))) for i, p in enumerate(outside)])
        here = F.col("key").bitwiseAND(F.lit(63)) == s
        split = F.when(here, finer) if split is None else split.when(here, finer)
    busy = shared.where(F.col("rows") > BUSY_KEY).select(F.explode(split).alias("key"), value)
    grouped = shared.where(F.col("rows") <= BUSY_KEY).select("key", value).unionByName(busy)
    grouped = grouped.repartition("key").sortWithinPartitions("key")
    return grouped.mapInArrow(lambda batches: _forest(batches, distance, to_smallest), "node bigint, low bigint")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE,
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, fingerprint`` (bigint) and ``component_id``.

    ``component_id`` is the smallest id that a chain of links reaches, the row's own included.
    Texts that are null, empty or without words share fingerprint 0 and are linked like any other.
    Rows without an id get their component's smallest id, or null if nothing in it has an id.
    Repeated rows come back as often as they came. Other columns of ``docs`` are ignored.
    """
    limit_batches(docs.sparkSession)
    prints = stored(docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint")), "fingerprints")
    roots = connected_components(fingerprint_links(prints.select("fingerprint"), distance, to_smallest=True))
    groups = (
        prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
        .join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    least = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    return prints.join(groups.join(least, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def near_duplicates_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_corpus_table(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest ``doc_id``.

    Rows without an id stay, since nothing tells them apart. Rows that share an id are told apart by their
    texts; of equal rows one stays.
    """
    limit_batches(docs.sparkSession)
    text_key = F.xxhash64("text")
    key_name, copy_name = unused_names(docs, 2)
    marked = docs.select("doc_id", text_key.alias(key_name), fingerprint(F.col("text"), shingle_words).alias("fingerprint"))
    prints = stored(marked, "fingerprints")
    roots = connected_components(fingerprint_links(prints.select("fingerprint"), distance, to_smallest=True))
    least = F.min(F.struct("doc_id", key_name)).alias("least")
    firsts = (
        prints.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(least)
        .join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    )
    kept = firsts.groupBy(F.coalesce("component", "fingerprint")).agg(F.min("least").alias("least")).select("least.*")
    same = Window.partitionBy("doc_id", key_name).orderBy(key_name)
    named = docs.withColumn(key_name, text_key).join(kept, ["doc_id", key_name], "left_semi").withColumn(copy_name, F.row_number().over(same))
    return named.where(F.col(copy_name) == 1).select(docs.columns).unionByName(docs.where("doc_id IS NULL"))
