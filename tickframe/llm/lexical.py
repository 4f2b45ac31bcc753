"""Ranked lexical search: the best documents for each query text, by exact integer BM25-like scores.

Documents are indexed in blocks: the postings (place, frequency) of every term that a query uses, and
each document's length. Statistics of the whole corpus give the terms' weights. Then every block is
searched term at a time, the rarest term first, with one accumulator per document:

* As long as a document first met now could still be among the ``k`` best, new accumulators are made.
* Once the remaining terms' largest possible gains together stay below the ``k``-th best partial score,
  no new ones are made; those that exist are updated to the end, so their scores are exact.

A task keeps the ``k`` best of its earlier blocks, so the limit rises and most later blocks need few
accumulators. Only ``k`` rows per query leave a task, however many documents hold a common term.

Queries are taken in groups of bounded size; each group is one pass over the texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.llm.storage import limit_batches, read_corpus_table, stored

TOP = 10
# Characters of query text searched in one pass; their terms and weights go to every worker.
QUERY_CHARS = 4_000_000
# Bytes of text in one index block.
BLOCK_BYTES = 8_000_000

# ASCII letters and digits and everything beyond ASCII make up terms; A-Z are lower-cased.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
# Stands for a missing id; the largest value, so that such rows come last among equal scores.
_NO_ID = np.iinfo(np.int64).max

_INDEX = "documents bigint, words bigint, ids binary, lengths binary, terms binary, rows binary, counts binary"
_INDEX_ARROW = pa.schema([("documents", pa.int64()), ("words", pa.int64()), *((n, pa.binary()) for n in ("ids", "lengths", "terms", "rows", "counts"))])

# What the ranking returns for the tables ``documents`` and ``benchmark``, in DuckDB's dialect.
LEXICAL_RANKING_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
), tf AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL),
lengths AS (SELECT doc_id, sum(tf)::BIGINT AS n FROM tf GROUP BY doc_id),
corpus AS (SELECT count(*) AS docs, sum(n)::BIGINT AS words FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(docs) + 2)::DOUBLE / (2 * count(*) + 1)::DOUBLE))::BIGINT AS w
    FROM tf, corpus GROUP BY term
), asked AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
), scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * docs) // words))))::BIGINT AS score
    FROM asked JOIN tf USING (term) JOIN lengths USING (doc_id) JOIN weights USING (term), corpus
    GROUP BY item_id, doc_id
), ranked AS (
    SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
    FROM scores WHERE score > 0
)
SELECT * FROM ranked WHERE rank <= 10
"""


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, repeats included."""
    return text.translate(_TERM_BYTES).split()


def _index_block(ids: list[int], lengths: list[int], found: list[Counter]) -> tuple:
    """The index row of one block: postings sorted by term."""
    sizes = [len(c) for c in found]
    terms = np.fromiter((t for c in found for t in c), np.int32, sum(sizes))
    counts = np.fromiter((n for c in found for n in c.values()), np.int64, len(terms))
    order = np.argsort(terms, kind="stable")
    rows = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)
    arrays = np.array(ids, np.int64), np.array(lengths, np.int64), terms[order], rows[order], counts[order]
    return len(ids), sum(lengths), *(a.tobytes() for a in arrays)


def _index(batches: Iterator[pa.RecordBatch], vocabulary: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Index rows of ``doc_id, text`` batches; documents without a term do not appear."""
    ids: list[int] = []
    lengths: list[int] = []
    found: list[Counter] = []
    held = 0

    def flush() -> pa.RecordBatch:
        row = _index_block(ids, lengths, found)
        ids.clear(), lengths.clear(), found.clear()
        return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, _INDEX_ARROW)], schema=_INDEX_ARROW)

    known = vocabulary.get
    for batch in batches:
        for doc, text in zip(batch.column(0), batch.column(1).cast(pa.binary())):
            data = text.as_py() or b""
            words = terms_of(data)
            if not words:
                continue
            ids.append(_NO_ID if doc.as_py() is None else doc.as_py())
            lengths.append(len(words))
            places = Counter(map(known, words))
            places.pop(None, None)
            found.append(places)
            held += len(data)
            if held >= BLOCK_BYTES:
                yield flush()
                held = 0
    if ids:
        yield flush()


def _document_counts(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Number of documents of this task that hold each term."""
    total = np.zeros(size, np.int64)
    for batch in batches:
        for packed in batch.column(0):
            total += np.bincount(np.frombuffer(packed.as_py(), np.int32), minlength=size)
    held = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(total[held])], names=["term", "documents"])


class Best:
    """The ``k`` best documents met so far for one query: highest score first, then smallest id."""

    def __init__(self, k: int):
        self.k = k
        self.scores = np.empty(0, np.int64)
        self.ids = np.empty(0, np.int64)

    def limit(self, partial: np.ndarray) -> int:
        """The ``k``-th best of the kept scores and the given ones; 0 while there are fewer."""
        scores = np.concatenate((self.scores, partial))
        return int(np.partition(scores, len(scores) - self.k)[-self.k]) if len(scores) >= self.k else 0

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate((self.scores, scores)), np.concatenate((self.ids, ids))
        first = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[first], ids[first]


class Block:
    """One index block, ready to be searched."""

    def __init__(self, row: dict, documents: int, words: int, weights: np.ndarray):
        read = lambda name, kind: np.frombuffer(row[name], kind)
        self.ids, self.rows = read("ids", np.int64), read("rows", np.int32)
        terms, counts = read("terms", np.int32), read("counts", np.int64)
        norm = 10 + 90 * read("lengths", np.int64) * documents // words
        self.gains = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * norm[self.rows]))
        self.edges = np.searchsorted(terms, np.arange(len(weights) + 1))
        self.most = np.zeros(len(weights), np.int64)
        held = np.flatnonzero(np.diff(self.edges))
        if len(held):
            self.most[held] = np.maximum.reduceat(self.gains, self.edges[held])

    def search(self, terms: np.ndarray, best: Best) -> None:
        """Add this block's documents to the best of a query whose ``terms`` come rarest first."""
        terms = terms[self.most[terms] > 0]
        remaining = np.cumsum(self.most[terms][::-1])[::-1]
        limit = best.limit(np.empty(0, np.int64))
        if not len(terms) or remaining[0] < limit:
            return
        scores = np.zeros(len(self.ids), np.int64)
        survivors = None
        for term, reachable in zip(terms.tolist(), remaining.tolist()):
            rows = self.rows[self.edges[term] : self.edges[term + 1]]
            gains = self.gains[self.edges[term] : self.edges[term + 1]]
            if survivors is None and reachable < limit:
                survivors = np.flatnonzero(scores)
            if survivors is None:
                scores[rows] += gains
                limit = best.limit(scores[scores > 0])
            else:
                at = np.minimum(np.searchsorted(rows, survivors), len(rows) - 1)
                met = rows[at] == survivors
                scores[survivors[met]] += gains[at[met]]
        hits = np.flatnonzero(scores) if survivors is None else survivors
        best.add(scores[hits], self.ids[hits])


def _search(batches: Iterator[pa.RecordBatch], queries: list[np.ndarray], documents: int, words: int, weights: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best documents of this task for each query."""
    best = [Best(k) for _ in queries]
    for batch in batches:
        for at in range(batch.num_rows):
            block = Block(batch.slice(at, 1).to_pylist()[0], documents, words, weights)
            for terms, found in zip(queries, best):
                block.search(terms, found)
    sizes = [len(b.ids) for b in best]
    ids, scores = (np.concatenate([getattr(b, n) for b in best] or [np.empty(0, np.int64)]) for n in ("ids", "scores"))
    numbers = pa.array(np.repeat(np.arange(len(best), dtype=np.int32), sizes))
    yield pa.RecordBatch.from_arrays([numbers, pa.array(ids, mask=ids == _NO_ID), pa.array(scores)], names=["query", "doc_id", "score"])


def _query_groups(items: DataFrame) -> Iterator[list[tuple[int | None, set[bytes]]]]:
    """Queries with their terms, in groups of bounded text size."""
    group: dict[int | None, set[bytes]] = {}
    held = 0
    for item, text in items.select(F.col("item_id").cast("bigint"), "text").orderBy("item_id").toLocalIterator():
        if held >= QUERY_CHARS and item not in group:
            yield list(group.items())
            group, held = {}, 0
        group.setdefault(item, set()).update(terms_of((text or "").encode("utf-8", "surrogatepass")))
        held += len(text or "")
    if group:
        yield list(group.items())


def _rank_group(docs: DataFrame, group: list[tuple[int | None, set[bytes]]], k: int) -> DataFrame | None:
    spark = docs.sparkSession
    names = sorted(set().union(*(terms for _, terms in group)))
    vocabulary = {term: i for i, term in enumerate(names)}
    index = stored(docs.mapInArrow(lambda b: _index(b, vocabulary), _INDEX), "lexical_index")
    documents, words = index.agg(F.sum("documents"), F.sum("words")).first()
    if not documents or not names:
        return None
    held = np.zeros(len(names), np.int64)
    counted = index.select("terms").mapInArrow(lambda b: _document_counts(b, len(names)), "term int, documents bigint")
    for term, n in counted.groupBy("term").agg(F.sum("documents")).collect():  # at most one row per query term
        held[term] = n
    weights = np.array([int(1000 * log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    rarest_first = lambda terms: np.array(sorted((vocabulary[t] for t in terms), key=lambda i: (held[i], i)), np.int64)
    queries = [rarest_first(terms) for _, terms in group]
    found = index.mapInArrow(lambda b: _search(b, queries, documents, words, weights, k), "query int, doc_id bigint, score bigint")
    ids = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(group)], "query int, item_id bigint")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = TOP) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents with the highest scores above 0 for each item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are ignored.
    Null and empty texts have no terms: such documents are never found and do not count in the statistics,
    such items find nothing. Item rows that share an id (null is one too) are searched as one text. Repeated
    document rows are ranked as often as they come; of equal scores the smaller id comes first, rows without
    an id last. Empty tables give no rows.
    """
    limit_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    parts = [part for group in _query_groups(items) if (part := _rank_group(texts, group, k)) is not None]
    if not parts:
        return docs.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    ranked = parts[0]
    for part in parts[1:]:
        ranked = ranked.unionByName(part)
    return ranked


def lexical_ranking_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(read_corpus_table(spark, sf_dir, "documents"), read_corpus_table(spark, sf_dir, "benchmark"))
