"""Packing of tokenised documents into fixed-length training sequences with a controlled mixture.

Every source is a queue of tokens. Sequences are filled by deficit round-robin: in each frame every
source is entitled to its target share of the tokens, gets the whole tokens of that entitlement, and
carries the remainder (its deficit) to the next frame. Since entitlements are known in advance, the
tokens that a source has delivered after ``i`` of ``n`` frames are ``amount * i // n``: any task can
work out where a document's tokens go from the document's place in its queue alone, so deficits carry
over sequences and partitions without any task waiting for another.

A frame is one sequence, or a few when there are so many sources that their remainders would leave
more than about a hundredth of a sequence empty. When a source runs out, the others share its part.

Texts are tokenised once; the ids are kept in the shared folder and read again for cutting.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import cached_property, lru_cache
from math import ceil

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickframe.llm.storage import limit_batches, read_corpus_table, stored

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
VOCABULARY = "byte_bpe_50k.tiktoken"
# The same vocabulary for the slower tokenizer, which takes white space of any length.
FULL_VOCABULARY = "byte_bpe_50k.json"
# The pattern that splits text before byte-pair merging; it belongs to the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Queue starts are sent to every worker up to this many rows (two dozen megabytes), and joined by a shuffle beyond.
BROADCAST_ROWS = 500_000
# Words whose ids a worker remembers.
_CACHED_WORDS = 150_000
_MIXED_SPACE = re.compile(r"\s |\s\s")
# The fast tokenizer's pattern matcher runs out of stack on white space of a million characters.
_LONG_SPACE = re.compile(r"\s{100000}")


class WordEncoder(dict):
    """Token ids (packed, 32 bits each) of a word with the space before it, remembered by word."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.folder = os.path.dirname(path)
        self.encoding = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def thorough(self) -> Tokenizer:
        tokenizer = Tokenizer.from_file(os.path.join(self.folder, FULL_VOCABULARY))
        tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        return tokenizer

    def _ids(self, text: str) -> bytes:
        if len(text) >= 100_000 and _LONG_SPACE.search(text):
            return np.array(self.thorough.encode(text, add_special_tokens=False).ids, "<u2").tobytes()
        return np.array(self.encoding.encode_ordinary(text), "<u2").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self._ids(" " + word)
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of a text. A single space between words always begins a new word of the split pattern."""
        if not text:
            return b""
        if _MIXED_SPACE.search(text):
            return self._ids(text)
        first, *words = text.split(" ")
        return self._ids(first) + b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


_QUEUED = pa.schema([
    ("doc_id", pa.int64()), ("source", pa.string()), ("part", pa.int32()), ("queued", pa.int64()),
    ("doc_tokens", pa.int64()), ("ids", pa.binary()),
])


def _tokenize(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """Ids of each text, and how many tokens its source has queued before it in this partition."""
    encoder, part, queued = _encoder(path), TaskContext.get().partitionId(), {}
    end = np.array([END_OF_DOCUMENT], "<u2").tobytes()
    for batch in batches:
        pa.default_memory_pool().release_unused()
        for at in range(0, batch.num_rows, 200):
            docs, sources, texts = (c.to_pylist() for c in batch.slice(at, 200).columns)
            if len(encoder) > _CACHED_WORDS:
                encoder.clear()
            ids = [encoder.encode(t) + end for t in texts]
            before = []
            for source, x in zip(sources, ids):
                before.append(queued.get(source, 0))
                queued[source] = before[-1] + len(x) // 2
            columns = docs, sources, [part] * len(docs), before, [len(x) // 2 for x in ids], ids
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _QUEUED.types)], schema=_QUEUED)


class Mixture:
    """When each source's tokens are due: phases of equal frames, a new phase when a source runs out."""

    def __init__(self, totals: dict[str, int], sequence: int, targets: dict[str, float] | None = None):
        self.sequence = sequence
        self.order = {source: i for i, source in enumerate(sorted(totals))}
        left = np.array([totals[s] for s in self.order], np.int64)
        share = np.array([(targets or totals).get(s, 0) for s in self.order], float)
        # Sources without a target fill what is left at the end, in proportion to their size.
        self.per_frame = max(1, ceil(100 * len(left) / sequence), ceil(int(left.sum()) / (sequence << 31)))
        room = self.per_frame * sequence - len(left)
        #: For each phase: its first frame, its number of frames, tokens delivered before it and in it, by source.
        self.phases: list[tuple[int, int, np.ndarray, np.ndarray]] = []
        frame, done = 0, np.zeros_like(left)
        while left.any():
            now = np.where(left > 0, share, 0)
            if not now.any():
                now = left.astype(float)
            rate = now / now.sum() * room
            active = now > 0
            needed = np.full(len(left), np.inf)
            needed[active] = left[active] / rate[active]
            frames = max(1, ceil(needed.min() - 1e-9))
            amount = np.where(needed <= frames * (1 + 1e-12), left, np.minimum(left, np.floor(rate * frames))).astype(np.int64)
            amount[~active] = 0
            self.phases.append((frame, frames, done, amount))
            frame, done, left = frame + frames, done + amount, left - amount

    def pieces(self, source: str, start: int, tokens: int) -> Iterator[tuple[int, int, int, int]]:
        """``from, length, sequence, offset`` of the pieces of a document whose tokens start at ``start`` in its queue."""
        k, end = self.order[source], start + tokens
        for first, frames, done, amount in self.phases:
            low, high = max(start, int(done[k])), min(end, int(done[k] + amount[k]))
            if low >= high:
                continue
            a, b = low - int(done[k]), high - int(done[k])  # within the phase
            total = int(amount[k])
            i = np.arange(a * frames // total, min(frames - 1, b * frames // total) + 1)
            whole, rest = np.divmod(amount[: k + 1, None], frames)
            delivered = lambda i: whole * i + rest * i // frames
            before, after = delivered(i), delivered(i + 1)
            base = (after[:-1] - before[:-1]).sum(0)
            for frame, at, x, y in zip((first + i).tolist(), base.tolist(), before[-1].tolist(), after[-1].tolist()):
                here, to = max(a, x), min(b, y)
                place = at + here - x
                while here < to:
                    sequence, offset = divmod(place, self.sequence)
                    length = min(to - here, self.sequence - offset)
                    yield here + int(done[k]) - start, length, frame * self.per_frame + sequence, offset
                    here, place = here + length, place + length


_PIECES = [
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
]


def _cut(batches: Iterator[pa.RecordBatch], mixture: Mixture, with_ids: bool) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(_PIECES + [("ids", pa.list_(pa.int32()))] * with_ids)
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            rows: list[tuple] = []
            for doc, source, start, tokens, packed in zip(*(c.to_pylist() for c in batch.slice(at, 200).columns)):
                ids = np.frombuffer(packed, "<u2").astype("<u4")
                for begin, length, sequence, offset in mixture.pieces(source, start, tokens):
                    piece = ids[begin : begin + length]
                    rows.append((doc, begin, length, zlib.crc32(piece), tokens, sequence, offset, *([piece] * with_ids)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def pack_sequences(
    docs: DataFrame, tokenizers: str, sequence_tokens: int = SEQUENCE_TOKENS, targets: dict[str, float] | None = None, with_ids: bool = True
) -> DataFrame:
    """Pieces of documents placed in sequences of at most ``sequence_tokens`` tokens.

    One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset`` and, if asked
    for, the token ``ids``. Each document's ids are followed by the end-of-document id; each id lies in
    exactly one piece. ``tokenizers`` is the folder with the vocabulary file. ``targets`` gives the share of
    tokens wanted from each source; without it every source gets its share of the corpus. Null texts count
    as empty (the end id alone), a null source as the source ``""``; repeated rows are packed as often as
    they come.
    """
    limit_batches(docs.sparkSession)
    path = os.path.join(tokenizers, VOCABULARY)
    rows = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("source", F.lit("")).alias("source"), "text")
    queued = stored(
        rows.mapInArrow(lambda b: _tokenize(b, path), "doc_id bigint, source string, part int, queued bigint, doc_tokens bigint, ids binary"), "tokens"
    )
    parts = queued.groupBy("source", "part").agg(F.sum("doc_tokens").alias("tokens"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(parts.select("source", "part", "tokens", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("ahead")), "queue_starts")
    mixture = Mixture({r[0]: r[1] for r in starts.groupBy("source").agg(F.sum("tokens")).collect()}, sequence_tokens, targets)

    small = starts.count() <= BROADCAST_ROWS
    placed = queued.join(F.broadcast(starts) if small else starts, ["source", "part"])
    schema = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
    return placed.select("doc_id", "source", F.col("ahead") + F.col("queued"), "doc_tokens", "ids").mapInArrow(
        lambda b: _cut(b, mixture, with_ids), schema + ", ids array<int>" * with_ids
    )


def packing_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every token of every document lies in sequences of 2048, mixed by source."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return pack_sequences(docs, os.environ["TOKENIZER_DIR"], with_ids=False)
