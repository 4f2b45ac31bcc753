"""Source divergence audit: how far each source's vocabulary lies from the other sources of its language.

Texts become term counts inside Arrow: lower-casing, splitting, dictionary encoding and a hash group-by
work on whole batches of texts, and only counts per (language, source, term) leave a task. Spark adds them
up. The counts are then dealt out in shards, each with all sources of a language for a share of its terms;
a shard becomes a matrix of terms by sources and yields its part of every divergence, so only one
number per pair of sources and the shard's leading terms go on.

Probabilities are smoothed integers in billionths and every division rounds down, so results are exact
and do not depend on how the work is cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.llm.storage import limit_batches, read_corpus_table, stored

SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
LEAST_DOCUMENTS = 3
TOP_TERMS = 200
# Counts in one shard, about.
SHARD_ROWS = 200_000
# Sizes of languages are sent to every worker up to this many rows.
BROADCAST_LANGUAGES = 100_000
# Cells of a shard's matrix worked on at a time.
_CELLS = 2_000_000

_COUNTS = "lang string, source string, term string, n bigint, docs bigint"
_PARTS = "lang string, source string, part string, item string, value bigint"

# What the audit returns for the table ``documents``, in DuckDB's dialect.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text FROM documents),
words AS (
    SELECT doc_id, lang, source, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
), terms AS (SELECT lang, term, count(*)::HUGEINT AS n FROM words GROUP BY lang, term HAVING count(DISTINCT doc_id) >= 3),
groups AS (SELECT DISTINCT lang, source FROM docs),
counts AS (
    SELECT g.lang, g.source, t.term, count(w.term)::HUGEINT AS n
    FROM groups g JOIN terms t USING (lang) LEFT JOIN words w ON w.lang = g.lang AND w.source = g.source AND w.term = t.term GROUP BY ALL
), p AS (
    SELECT lang, source, term, n, 1 + (1000000000 * (n + 1)) // (sum(n) OVER w + count(*) OVER w)::HUGEINT AS p
    FROM counts WINDOW w AS (PARTITION BY lang, source)
), whole AS (
    SELECT lang, term, 1 + (1000000000 * (n + 1)) // (sum(n) OVER w + count(*) OVER w)::HUGEINT AS q FROM terms WINDOW w AS (PARTITION BY lang)
), found AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
           coalesce((SELECT sum(((x.p - y.p) * (x.p - y.p)) // y.p) FROM p x JOIN p y USING (lang, term)
                     WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0)::BIGINT AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
    UNION ALL
    SELECT lang, source, 'term', term, (((p - q) * (p - q)) // q)::BIGINT FROM p JOIN whole USING (lang, term) WHERE n > 0 AND p > q
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank FROM found
)
SELECT * FROM ranked WHERE part = 'pair' OR rank <= 200
"""


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts of ``lang, source, text`` batches; one row without a term for every group of rows."""
    for batch in batches:
        pa.default_memory_pool().release_unused()
        lang, source, text = batch.columns
        groups = pa.table({"lang": lang, "source": source}).group_by(["lang", "source"]).aggregate([])
        pieces = pc.split_pattern_regex(pc.ascii_lower(text), SEPARATORS)
        doc, term = pc.list_parent_indices(pieces), pc.list_flatten(pieces)
        worded = pc.not_equal(term, "")
        doc, term = doc.filter(worded), term.filter(worded).dictionary_encode()
        # Codes are small integers, so a document and a term make one key.
        size = max(1, len(term.dictionary))
        key = pc.add(pc.multiply(doc.cast(pa.int64()), size), term.indices.cast(pa.int64()))
        by_doc = pa.table({"key": key}).group_by("key").aggregate([([], "count_all")])
        doc, code = np.divmod(by_doc["key"].to_numpy(), size)
        counted = pa.table({
            "lang": lang.take(pa.array(doc)), "source": source.take(pa.array(doc)), "code": code, "n": by_doc["count_all"],
        }).group_by(["lang", "source", "code"]).aggregate([("n", "sum"), ("n", "count")])
        found = pa.table({
            "lang": counted["lang"], "source": counted["source"], "term": term.dictionary.take(counted["code"].combine_chunks()),
            "n": counted["n_sum"], "docs": counted["n_count"],
        })
        none = pa.nulls(groups.num_rows, pa.string()), *[pa.array(np.zeros(groups.num_rows, np.int64))] * 2
        bare = pa.table([groups["lang"], groups["source"], *none], schema=found.schema)
        yield from pa.concat_tables([found, bare]).combine_chunks().to_batches()


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences of each term in each source, and documents that hold it.

    Every (language, source) group also has one row with a null term.
    """
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    return rows.mapInArrow(_count_terms, _COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def smoothed(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(10^9 * (counts + 1) / total)`` by long division in base 1000, so that nothing overflows."""
    quotient, rest = np.divmod(counts + 1, total)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, total)
        quotient = quotient * 1000 + digit
    return quotient + 1


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _diverge(table: pa.Table, top: int) -> pa.Table:
    """One shard's part of each pair's divergence, and its leading terms per source.

    Rows without a term carry the size of each source: ``n`` is its number of kept words, ``kept`` the number
    of kept terms of the language and ``words`` their occurrences in all its sources.
    """
    lang = table["lang"][0].as_py()
    sizes = table.filter(pc.is_null(table["term"]))
    rows = table.filter(pc.is_valid(table["term"]))
    sources = sizes["source"].to_pylist()
    kept, words = sizes["kept"][0].as_py(), sizes["words"][0].as_py()
    place = pc.index_in(rows["source"], pa.array(sources, pa.string())).to_numpy()
    terms = rows["term"].combine_chunks().dictionary_encode()
    code, count, names = terms.indices.to_numpy(), rows["n"].to_numpy(), terms.dictionary
    order = np.argsort(code, kind="stable")
    code, count, place = code[order], count[order], place[order]
    total = sizes["n"].to_numpy()[:, None] + kept
    divergence = np.zeros((len(sources), len(sources)), np.int64)
    leading: list[list[pa.Table]] = [[] for _ in sources]
    step = max(1, _CELLS // len(sources))
    first_of = lambda found: found.take(pc.sort_indices(found, [("value", "descending"), ("item", "ascending")])[:top])
    for start in range(0, len(names), step):
        width = min(step, len(names) - start)
        a, b = np.searchsorted(code, [start, start + width])
        counts = np.zeros((len(sources), width), np.int64)
        counts[place[a:b], code[a:b] - start] = count[a:b]
        p = smoothed(counts, total)
        q = smoothed(counts.sum(0), np.int64(words + kept))
        for i in range(len(sources)):
            divergence[i] += _distance(p[i], p).sum(1)
            ahead = np.flatnonzero((counts[i] > 0) & (p[i] > q))
            found = pa.table({"item": names.take(pa.array(ahead + start)), "value": _distance(p[i][ahead], q[ahead])})
            leading[i].append(first_of(found))
    pairs = [(s, "pair", o, int(divergence[i, j])) for i, s in enumerate(sources) for j, o in enumerate(sources) if i != j]
    for source, found in zip(sources, leading):
        best = first_of(pa.concat_tables(found)) if found else pa.table({"item": [], "value": []})
        pairs += [(source, "term", item, value) for item, value in zip(best["item"].to_pylist(), best["value"].to_pylist())]
    columns = list(zip(*pairs)) or [()] * 4
    types = pa.string(), pa.string(), pa.string(), pa.int64()
    return pa.table([pa.array([lang] * len(pairs), pa.string()), *(pa.array(c, t) for c, t in zip(columns, types))], names=["lang", "source", "part", "item", "value"])


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank``: divergences of each source within its language.

    Part ``pair``: ``item`` is another source of the language and ``value`` the chi-squared distance from it,
    summed over all terms that at least ``least_documents`` documents of the language hold. Part ``term``:
    ``item`` is a term that the source uses more than its language does, ranked up to ``top_terms``.
    Null languages, sources and texts count as empty strings; a source without terms still has its pairs.
    Repeated rows count as often as they come, other columns are ignored, an empty table gives no rows.
    """
    limit_batches(docs.sparkSession)
    counts = stored(term_counts(docs), "term_counts")
    held = F.sum("docs").over(Window.partitionBy("lang", "term"))
    kept = stored(counts.where("term IS NOT NULL").withColumn("held", held).where(F.col("held") >= least_documents).select("lang", "source", "term", "n"), "kept_terms")
    # Each language's kept terms are dealt out in as many shards as its counts need.
    by_lang = kept.groupBy("lang").agg(F.sum("n").alias("words"), F.ceil(F.count("*") / SHARD_ROWS).cast("int").alias("shards"))
    terms = kept.select("lang", "term").distinct().groupBy("lang").agg(F.count("*").alias("kept"))
    langs = stored(by_lang.join(terms, "lang"), "languages")
    if langs.count() <= BROADCAST_LANGUAGES:  # otherwise a shuffle join, in which adaptive execution splits large languages
        langs = F.broadcast(langs)
    sizes = (
        counts.where("term IS NULL").select("lang", "source")
        .join(kept.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left").join(langs, "lang", "left")
        .select("lang", F.explode(F.sequence(F.lit(0), F.coalesce("shards", F.lit(1)) - 1)).alias("shard"), "source", F.lit(None).cast("string").alias("term"),
                *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n", "kept", "words")))
    )
    none = F.lit(None).cast("bigint")
    dealt = kept.join(langs, "lang").select(
        "lang", F.pmod(F.xxhash64("term"), "shards").cast("int").alias("shard"), "source", "term", "n", none.alias("kept"), none.alias("words")
    )
    parts = dealt.unionByName(sizes).groupBy("lang", "shard").applyInArrow(lambda table: _diverge(table, top_terms), _PARTS)
    # A term lies in one shard, so the sum adds up pairs only.
    found = parts.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return found.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top_terms))


def source_divergence_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that mark each source."""
    return source_divergence(read_corpus_table(spark, sf_dir, "documents"))
