"""Removal of repeated passages: Rabin-Karp hashes of every fixed-length word window.

A window is ``window_words`` consecutive words of one document. Every window of every text is hashed
with rolling polynomials over its words, and equal hashes are brought together: a window that also starts
in a document with a smaller id is a repeat, and all words it covers go. Windows that overlap merge into
maximal intervals, so a long shared passage is one cut.

The polynomials are taken modulo three primes below 2^31, over 128-bit digests of the words, and 86 bits of
them are compared. Different windows agree in all 86 with a chance of one in 10^25, however regular their texts.

What keeps shuffle and memory small:

* Windows travel packed. Neighbouring windows mostly share their smallest short gram, so they are
  routed by that gram and leave as runs: one document reference for the run and eleven bytes a window.
* Each block of texts is compared with itself first. Only the smallest document of a block has to
  ask the rest of the corpus; the other copies are already known to be repeats. A passage that
  occurs in a third of all documents thus leaves each block once.
* A first pass counts the windows of each range of grams in Spark. From these counts the windows are dealt
  into buckets of about ``BUCKET_WINDOWS``, whatever the size of the corpus; windows around a very
  common gram are spread over several buckets by their own hashes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.expressions import unused_names
from tickframe.llm.storage import limit_batches, read_corpus_table

WINDOW_WORDS = 50
# Length of the gram that routes a window.
ROUTING_WORDS = 8
# Bytes of text hashed at a time.
BLOCK_BYTES = 2_000_000
WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Bases of the polynomials, and the largest primes below 2^31 as their moduli.
_POLYNOMIALS = ((1_103_515_245, 2147483647), (1_664_525_013, 2147483629), (1_812_433_253, 2147483587))
# Grams are counted in so many ranges, and windows dealt into buckets of about this size.
GRAM_RANGES = 1 << 16
BUCKET_WINDOWS = 1_000_000
_CACHED_WORDS = 200_000
_PACKED = "bucket int, doc binary, text binary, start binary, size binary, hashes binary, checks binary"
_SPANS = "doc_id bigint, text_key bigint, first int, last int"


class _Digests(dict):
    """128-bit digests of words, remembered by word."""

    def __missing__(self, word: bytes) -> bytes:
        digest = self[word] = xxhash.xxh3_128_digest(word)
        return digest


def _powers(base: int, modulus: int, n: int) -> np.ndarray:
    """``base ** i % modulus`` for i below ``n``."""
    out = np.ones(n, np.uint64)
    done = 1
    while done < n:
        out[done : 2 * done] = out[: min(done, n - done)] * np.uint64(pow(base, done, modulus)) % np.uint64(modulus)
        done *= 2
    return out


class RollingHash:
    """Hashes of word ranges of one block of texts, each in constant time."""

    def __init__(self, texts: list[bytes], digests: _Digests | None = None):
        known = _Digests() if digests is None else digests
        split = [t.split() for t in texts]  # at ASCII white space
        #: Index of the first word of each text, and the number of words at the end.
        self.first = np.concatenate(([0], np.cumsum([len(words) for words in split], dtype=np.int64)))
        if len(known) > _CACHED_WORDS:
            known.clear()
        hashed = np.frombuffer(b"".join([known[w] for words in split for w in words]), "<u8").reshape(-1, 2)
        low, high = hashed[:, 0], hashed[:, 1]
        self.values = low >> np.uint64(22), high >> np.uint64(22), low ^ (high << np.uint64(42))

    def _polynomial(self, number: int, words: int) -> np.ndarray:
        """One polynomial's value, below 2^31, of ``words`` words from each word on."""
        base, modulus = _POLYNOMIALS[number]
        value, m = self.values[number], np.uint64(modulus)
        n = max(0, len(value) - words + 1)
        # Below 2^31 each, so fewer than 2^33 of them add up without a remainder being taken.
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(value % m * _powers(base, modulus, len(value)) % m, dtype=np.uint64)))
        return (sums[words : words + n] - sums[:n]) % m * _powers(pow(base, -1, modulus), modulus, n) % m

    def windows(self, words: int) -> np.ndarray:
        """Hash of ``words`` words from each word on, across the borders of texts too: two polynomials, spread over 64 bits."""
        h = self._polynomial(0, words) << np.uint64(31) | self._polynomial(1, words)
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))

    def checks(self, words: int) -> np.ndarray:
        """The low 24 bits of the third polynomial of the same windows."""
        return (self._polynomial(2, words) & np.uint64(0xFFFFFF)).astype("<u4")


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = np.minimum(x[:-step], x[step:])
        done += step
    return x


def _least(hashes: np.ndarray, checks: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each element the smallest document among those with the same hash and check."""
    order = np.argsort(hashes)
    same = hashes[order][1:] == hashes[order][:-1]
    if (same & (checks[order][1:] != checks[order][:-1])).any():  # different windows with one hash
        order = np.lexsort((checks, hashes))
    heads = _runs(hashes[order], checks[order])
    out = np.empty_like(docs)
    out[order] = np.repeat(np.minimum.reduceat(docs[order], heads), np.diff(np.append(heads, len(docs))))
    return out


def _runs(*same: np.ndarray) -> np.ndarray:
    """Indices at which a run begins, given what must go on unchanged."""
    cut = np.zeros(len(same[0]) - 1, bool)
    for x in same:
        cut |= x[1:] != x[:-1]
    return np.flatnonzero(np.concatenate(([True], cut)))


def _to_three_bytes(checks: np.ndarray) -> bytes:
    return checks.view(np.uint8).reshape(-1, 4)[:, :3].tobytes()


def _from_three_bytes(data: np.ndarray) -> np.ndarray:
    padded = np.zeros((len(data) // 3, 4), np.uint8)
    padded[:, :3] = data.reshape(-1, 3)
    return padded.view("<u4").ravel()


class Block:
    """All windows of one block of texts, with the range of grams that each belongs to."""

    def __init__(self, texts: list[bytes], window: int, digests: _Digests | None = None):
        self.window, self.hashed = window, RollingHash(texts, digests)
        per_text = np.maximum(0, np.diff(self.hashed.first) - window + 1)
        total = int(per_text.sum())
        self.text = np.repeat(np.arange(len(texts), dtype=np.int32), per_text)
        self.position = np.arange(total) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        self.at = self.hashed.first[self.text] + self.position
        gram = min(ROUTING_WORDS, window)
        least = _sliding_min(self.hashed.windows(gram), window - gram + 1) if total else np.empty(0, np.uint64)
        self.range = (least[self.at] % np.uint64(GRAM_RANGES)).astype(np.int64)

    def compare(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows that no smaller document of the block has, and the others, which are known repeats."""
        if not len(self.at):
            return self.at, self.at
        self.hashes, self.checks = self.hashed.windows(self.window)[self.at], self.hashed.checks(self.window)[self.at]
        doc = docs[self.text]
        known = doc > _least(self.hashes, self.checks, doc)
        return np.flatnonzero(~known), np.flatnonzero(known)


def _blocks(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[tuple[np.ndarray, np.ndarray, Block]]:
    """Documents, text keys and windows of ``doc_id, text_key, text`` rows, block by block."""
    docs: list[int] = []
    keys: list[int] = []
    texts: list[bytes] = []
    digests = _Digests()
    held = 0
    for batch in batches:
        pa.default_memory_pool().release_unused()
        for doc, key, text in zip(batch.column(0), batch.column(1), batch.column(2).cast(pa.binary())):
            docs.append(doc.as_py()), keys.append(key.as_py()), texts.append(text.as_py())
            held += len(texts[-1])
            if held >= BLOCK_BYTES:
                yield np.array(docs, np.int64), np.array(keys, np.int64), Block(texts, window, digests)
                docs.clear(), keys.clear(), texts.clear()
                held = 0
    if texts:
        yield np.array(docs, np.int64), np.array(keys, np.int64), Block(texts, window, digests)


def _count_ranges(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Number of windows in each range of grams."""
    total = np.zeros(GRAM_RANGES, np.int64)
    for _, _, block in _blocks(batches, window):
        total += np.bincount(block.range, minlength=GRAM_RANGES)
    held = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(total[held])], names=["gram_range", "windows"])


class Dealing:
    """Which bucket a window goes to, given the number of windows in each range of grams."""

    def __init__(self, windows: np.ndarray):
        self.first = (np.cumsum(windows) - windows) // BUCKET_WINDOWS
        self.spread = np.maximum(1, -(-windows // BUCKET_WINDOWS))
        self.buckets = int((self.first + self.spread).max())

    def bucket(self, gram_range: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return (self.first[gram_range] + (hashes % self.spread[gram_range].astype(np.uint64)).astype(np.int64)).astype(np.int32)


def _pack(batches: Iterator[pa.RecordBatch], window: int, dealing: Dealing) -> Iterator[pa.RecordBatch]:
    """The windows of all blocks, packed by block and bucket; known repeats go without hashes."""
    schema = pa.schema([("bucket", pa.int32()), *((n, pa.binary()) for n in ("doc", "text", "start", "size", "hashes", "checks"))])
    for turn, (docs, keys, block) in enumerate(_blocks(batches, window)):

        def rows(chosen: np.ndarray, where: np.ndarray, with_hashes: bool) -> Iterator[tuple]:
            if not len(chosen):
                return
            heads = _runs(where, block.text[chosen], block.at[chosen] - np.arange(len(chosen)))
            edges = np.append(heads, len(chosen))
            size = np.diff(edges).astype(np.int32)
            run_text, run_start = block.text[chosen][heads], block.position[chosen][heads].astype(np.int32)
            run_where = where[heads]
            groups = np.append(_runs(run_where), len(heads))
            for a, b in zip(groups, groups[1:]):
                here = chosen[edges[a] : edges[b]]
                yield (
                    int(run_where[a]), docs[run_text[a:b]].tobytes(), keys[run_text[a:b]].tobytes(), run_start[a:b].tobytes(), size[a:b].tobytes(),
                    *((block.hashes[here].tobytes(), _to_three_bytes(block.checks[here])) if with_hashes else (None, None)),
                )

        asking, repeats = block.compare(docs)
        found = list(rows(repeats, np.full(len(repeats), turn % dealing.buckets, np.int32), False))
        if len(asking):
            where = dealing.bucket(block.range[asking], block.hashes[asking])
            order = np.argsort(where, kind="stable")
            found += rows(asking[order], where[order], True)
        for i in range(0, len(found), 256):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found[i : i + 256]), schema.types)], schema=schema)


def _count(table: pa.Table, window: int) -> pa.Table:
    """Intervals of repeated words among the packed windows of one bucket."""

    def column(name: str, kind: str, rows: pa.Table) -> np.ndarray:
        return np.frombuffer(b"".join(x.as_py() for x in rows.column(name)), kind)

    asking = table.filter(table.column("hashes").is_valid())
    known = table.filter(table.column("hashes").is_null())
    doc, text, start, size = (column(n, k, asking) for n, k in (("doc", "<i8"), ("text", "<i8"), ("start", "<i4"), ("size", "<i4")))
    parts = [[column(n, k, known) for n, k in (("doc", "<i8"), ("text", "<i8"), ("start", "<i4"), ("size", "<i4"))]]
    if len(doc):
        of = np.repeat(np.arange(len(doc)), size)
        hits = np.flatnonzero(doc[of] > _least(column("hashes", "<u8", asking), _from_three_bytes(column("checks", "u1", asking)), doc[of]))
        if len(hits):
            run = of[hits]
            heads = _runs(run, hits - np.arange(len(hits)))
            at = hits[heads] - (np.cumsum(size, dtype=np.int64) - size)[run[heads]]
            parts.append([doc[run[heads]], text[run[heads]], start[run[heads]] + at, np.diff(np.append(heads, len(hits)))])
    doc, text, start, size = (np.concatenate(c) for c in zip(*parts))
    return pa.table({
        "doc_id": pa.array(doc, pa.int64()), "text_key": pa.array(text, pa.int64()),
        "first": pa.array(start.astype(np.int32)), "last": pa.array((start + size + window - 2).astype(np.int32)),
    })


def repeated_spans(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Word intervals ``first`` to ``last`` (from 0, both included) that repeat a smaller document's words.

    ``docs`` has ``doc_id`` and ``text``; ``text_key`` in the result is the XXH64 of the text, for rows
    that share an id. Intervals of one text may touch or overlap.
    """
    limit_batches(docs.sparkSession)
    rows = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_key"), "text"
    )
    counted = rows.mapInArrow(lambda batches: _count_ranges(batches, window_words), "gram_range int, windows bigint")
    windows = np.zeros(GRAM_RANGES, np.int64)
    for gram_range, n in counted.groupBy("gram_range").agg(F.sum("windows")).collect():
        windows[gram_range] = n
    dealing = Dealing(windows)
    packed = rows.mapInArrow(lambda batches: _pack(batches, window_words, dealing), _PACKED)
    return packed.groupBy("bucket").applyInArrow(lambda table: _count(table, window_words), _SPANS)


def _cut(text: str, spans: list[dict]) -> tuple[str, int, int]:
    """The text without the words in ``spans``, its number of words, and how many went."""
    words = [m.start() for m in WORD.finditer(text)]
    if not spans:
        return text, len(words), 0
    kept, removed, at, done = [], 0, 0, 0
    for first, last in sorted((s["first"], s["last"]) for s in spans):
        first = max(first, done)
        if last < first:
            continue
        kept.append(text[at : words[first]])
        at = words[last + 1] if last + 1 < len(words) else len(text)
        removed += last + 1 - first
        done = last + 1
    return "".join(kept) + text[at:], len(words), removed


def remove_repeats(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and columns ``n_words`` and ``n_removed``.

    The first document (by id) that has a passage keeps it. White space between kept words stays.
    A null text stays null and has no words; rows without an id are kept whole and count for nobody.
    Repeats are judged on the texts as given, not on what is left of them. ``n_words`` and ``n_removed``
    replace columns of those names.
    """

    @F.arrow_udf("struct<text string, n_words bigint, n_removed bigint>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()
        done = [(None, 0, 0) if t is None else _cut(t, s or []) for t, s in zip(map(_py, texts), map(_py, spans))]
        columns = zip(*done) if done else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()))], ["text", "n_words", "n_removed"]
        )

    id_name, key_name, spans_name, cut_name = unused_names(docs, 4)
    spans = (
        repeated_spans(docs, window_words)
        .groupBy(F.col("doc_id").alias(id_name), F.col("text_key").alias(key_name))
        .agg(F.collect_list(F.struct("first", "last")).alias(spans_name))
    )
    joined = docs.join(spans, (docs["doc_id"] == F.col(id_name)) & (F.xxhash64(docs["text"]) == F.col(key_name)), "left")
    done = joined.withColumn(cut_name, cut("text", spans_name)).drop(id_name, key_name, spans_name)
    return done.withColumns({c: F.col(f"{cut_name}.{c}") for c in ("text", "n_words", "n_removed")}).drop(cut_name)


def _py(x: pa.Scalar):
    return x.as_py()


def substring_dedup_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words removed from every document as repeats, and a digest of the words kept."""
    docs = read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    words = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(F.trim(words), 256).alias("kept_sha256"))
