"""Language identification by cross-parsing against suffix automata.

For each language a suffix automaton is built over a sample of labelled text; it recognises every
substring of that sample. A new text is parsed greedily into the longest phrases that the automaton
knows. Text in the automaton's language needs few long phrases, other text many short ones, so the
language with the fewest phrases per character (the smallest cross-parsing entropy) wins.

Texts are parsed whole, in stretches of ``STRETCH`` characters side by side, so that every step
advances thousands of stretches at once. A phrase ends where a stretch ends, in every language alike.

The sample is bounded: per language at most ``sample_texts`` texts of at most ``sample_chars``
characters in all. Only the sample travels to the workers, which build the automata once each.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.llm.storage import limit_batches, read_corpus_table

SAMPLE_TEXTS = 100
SAMPLE_CHARS = 30_000
UNDETERMINED = "und"
# Characters parsed as one lane, and characters taken at a time.
STRETCH = 256
BLOCK_CHARS = 2_000_000
# Symbols of the automata: the padding, any rare character, then the sample's most frequent ones.
SYMBOLS = 64
_PAD, _RARE = 0, 1
_NEW_PHRASE = np.int32(1 << 30)


def sample_by_language(docs: DataFrame, texts: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS) -> list[tuple[str, str]]:
    """``(language, text)`` pairs, sorted: up to ``texts`` different labelled texts per language, shared fairly.

    Texts are drawn by their hash, so the same rows give the same sample. Of a text longer than
    ``chars // texts`` times four, that many characters are used; texts that agree in them count once.
    """
    text = F.substring("text", 1, max(1, 4 * chars // texts))
    labelled = docs.where("lang IS NOT NULL AND length(text) > 0").select("lang", text.alias("text"), F.xxhash64(text).alias("draw"))
    order = Window.partitionBy("lang").orderBy("draw")
    # Only hashes are compared between all rows; the few texts drawn are fetched afterwards.
    drawn = labelled.select("lang", "draw").distinct().withColumn("n", F.row_number().over(order)).where(F.col("n") <= texts)
    rows = (
        labelled.join(F.broadcast(drawn), ["lang", "draw"]).groupBy("lang", "n").agg(F.min("text").alias("text"))
        .orderBy("lang", "n").select("lang", "text").collect()
    )
    joined: dict[str, str] = {}
    for r in rows:
        joined[r["lang"]] = (joined.get(r["lang"], "") + "\n" + r["text"])[: chars + 1]
    return sorted(joined.items())


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring; state 0 is the start."""
    steps: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for c in symbols:
        state, at = len(steps), last
        steps.append({}), link.append(0), length.append(length[last] + 1)
        while at >= 0 and c not in steps[at]:
            steps[at][c] = state
            at = link[at]
        if at >= 0:
            target = steps[at][c]
            if length[target] != length[at] + 1:
                copy = len(steps)
                steps.append(dict(steps[target])), link.append(link[target]), length.append(length[at] + 1)
                link[target] = copy
                while at >= 0 and steps[at].get(c) == target:
                    steps[at][c] = copy
                    at = link[at]
                target = copy
            link[state] = target
        last = state
    return steps


def _table(symbols: list[int]) -> np.ndarray:
    """Next state by state and symbol; where no phrase goes on, the first state of a new phrase, marked."""
    steps = suffix_automaton(symbols)
    restart = np.full(SYMBOLS, _NEW_PHRASE, np.int32)
    for c, to in steps[0].items():
        restart[c] = _NEW_PHRASE | (to * SYMBOLS)
    table = np.tile(restart, (len(steps), 1))
    for state, out in enumerate(steps[1:], 1):
        for c, to in out.items():
            table[state, c] = to * SYMBOLS
    table[:, _PAD] = np.arange(len(steps), dtype=np.int32) * SYMBOLS
    return table.ravel()


class LanguageModel:
    """The automata of all languages in a sample, over one alphabet."""

    def __init__(self, sample: tuple[tuple[str, str], ...]):
        self.languages = [language for language, _ in sample]
        lowered = [text.lower() for _, text in sample]
        common = Counter("".join(lowered)).most_common(SYMBOLS - 2)
        self.symbol = np.full(0x110000, _RARE, np.uint8)
        for i, (c, _) in enumerate(sorted(common), 2):
            self.symbol[ord(c)] = i
        self.tables = [_table(self.encode(text).tolist()) for text in lowered]

    def encode(self, lowered: str) -> np.ndarray:
        return self.symbol[np.frombuffer(lowered.encode("utf-32-le", "surrogatepass"), "<u4")]

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Phrases that each text needs (rows) in each language (columns)."""
        lanes = [-(-len(t) // STRETCH) for t in texts]
        cells = np.zeros((sum(lanes), STRETCH), np.uint8)
        flat, at = cells.ravel(), 0
        for text, n in zip(texts, lanes):
            flat[at : at + len(text)] = self.encode(text)
            at += n * STRETCH
        columns = np.ascontiguousarray(cells.T)
        owner = np.repeat(np.arange(len(texts)), lanes)
        found = np.zeros((len(texts), len(self.tables)))
        for k, table in enumerate(self.tables):
            state, count = np.zeros(len(cells), np.int32), np.zeros(len(cells), np.int32)
            for column in columns:
                state = table[state + column]
                count += state >> 30
                state &= ~_NEW_PHRASE
            found[:, k] = np.bincount(owner, count, len(texts))
        return found

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and score of each text."""
        out = [(UNDETERMINED, 0.0)] * len(texts)
        if not self.languages:
            return out
        block: list[tuple[int, str]] = []
        held = 0

        def flush() -> None:
            for (i, text), counts in zip(block, self.phrases([t for _, t in block])):
                rate = (counts + 1) / len(text)
                best = int(rate.argmin())
                others = np.delete(rate, best)
                out[i] = (self.languages[best], float(1 - rate[best] / others.min()) if len(others) else 1.0)
            block.clear()

        for i, text in enumerate(texts):
            if text and any(map(str.isalpha, text)):
                block.append((i, text.lower()))
                held += len(text)
                if held >= BLOCK_CHARS:
                    flush()
                    held = 0
        if block:
            flush()
        return out


def detected_language(text: Column, sample: list[tuple[str, str]]) -> Column:
    """Struct ``lang_pred, score`` for a text column, judged by the languages of ``sample``.

    ``score`` is the share of phrases saved against the second-best language, from 0 (a tie, won by
    the first in alphabetical order) to 1 (also if there is no other language). Texts that are null
    or without letters, and all texts if the sample is empty, are ``und`` with score 0.
    """
    fixed = tuple(map(tuple, sample))

    @F.arrow_udf("struct<lang_pred string, score double>")
    def detect(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Built once a task and gone with it: workers live on and serve other stages.
        model = LanguageModel(fixed)
        for texts in batches:
            found = [f for at in range(0, len(texts), 1000) for f in model.predict(texts.slice(at, 1000).to_pylist())]
            yield pa.StructArray.from_arrays(
                [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang_pred", "score"]
            )

    return detect(text)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids that models never learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """``docs`` with ``held_out, lang_pred, score``; learns from labelled rows that are not held out.

    Repeated rows are judged alike. Rows without a ``doc_id`` are not held out. Columns of these names
    are replaced.
    """
    limit_batches(docs.sparkSession)
    known = docs.where(~held_out(F.col("doc_id")))
    judged = docs.withColumn("_found", detected_language(F.col("text"), sample_by_language(known)))
    added = {"held_out": held_out(F.col("doc_id")), "lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}
    return judged.withColumns(added).drop("_found")


def language_id_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, with the documents held out of learning marked."""
    docs = read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    return identify_languages(docs).select("doc_id", "held_out", "lang_pred", "score")
