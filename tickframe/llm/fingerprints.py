"""Document fingerprints by consistent weighted sampling.

The terms of a text are its word shingles, weighted by how often they occur. For each of ``SAMPLES``
positions every term draws gamma-distributed values ``r`` and ``c`` and a uniform ``beta`` from its own
hash. They turn the term's weight into a level ``t = floor(ln(weight) / r + beta)`` and a value
``c * exp(-r * (t - beta + 1))``; the term with the smallest value is sampled, and the position keeps a
16-bit hash of the term and its level. Two texts agree at a position with a probability equal to the
generalised Jaccard similarity of their weighted terms (and by chance once in 65,536).

For a term that occurs once the level is 0 and the value is a plain exponential draw. The draws are
built up from that one (a gamma value of shape two cut at a uniform place gives two exponential values),
so terms of weight one, nearly all of them, need a single integer multiplication per position.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickframe.llm.substrings import RollingHash

SAMPLES = 64
SHINGLE_WORDS = 5
BLOCK_BYTES = 1_000_000

_SEEDS = np.random.default_rng(11).integers(1, 1 << 63, (2, SAMPLES), dtype=np.uint64)
_MIX = np.uint64(0x9FB21C651E98DF25)
_LOW = np.uint64(0xFFFF)


def _mark(x: np.ndarray) -> np.ndarray:
    """16 bits that stand for a value."""
    return ((x ^ (x >> np.uint64(29))) * _MIX) >> np.uint64(48)


def _exponential(u: np.ndarray) -> np.ndarray:
    return -np.log1p(-(u >> np.uint64(11)).astype(float) / (1 << 53))


def _heavy(u: np.ndarray, log_weight: np.ndarray) -> np.ndarray:
    """Packed draws of terms that occur more than once: value in the upper bits, mark in the lower 16."""
    a = np.maximum(_exponential(u), 1e-300)
    other, third = (u ^ (u >> np.uint64(31))) * np.uint64(0xA0761D6478BD642F), (u ^ (u >> np.uint64(27))) * np.uint64(0xE7037ED1A0B428DB)
    c = a + _exponential(other)
    first, second = np.log(c / a), _exponential(third)
    r = np.maximum(first + second, 1e-300)  # r * (1 - beta) is `first`, r * beta is `second`
    level = np.floor(log_weight / r + second / r)
    value = -np.expm1(-c * np.exp(-(r * level + first)))
    scaled = np.minimum(value * 2.0**64, 2.0**64 - 4096).astype(np.uint64)
    marks = np.where(level == 0, _mark(u), _mark(u + (level.astype(np.uint64) * _MIX)))
    return (np.where(level == 0, u, scaled) & ~_LOW) | marks


def _terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: text number (sorted), hash and count. Short texts are one shingle."""
    hashed = RollingHash(texts)
    counts = np.diff(hashed.first)
    number = np.maximum(0, counts - SHINGLE_WORDS + 1)
    text = np.repeat(np.arange(len(texts)), number)
    at = hashed.first[text] + np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
    hashes = hashed.windows(SHINGLE_WORDS)[at]
    for n in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(counts == n)
        if len(short):
            text, hashes = np.concatenate((text, short)), np.concatenate((hashes, hashed.windows(n)[hashed.first[short]]))
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    heads = np.flatnonzero(np.concatenate(([True], (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])))) if len(text) else np.empty(0, int)
    return text[heads], hashes[heads], np.diff(np.append(heads, len(text)))


def signatures(texts: list[bytes]) -> np.ndarray:
    """One row of ``SAMPLES`` 16-bit marks for each text; zeros for a text without words."""
    out = np.zeros((len(texts), SAMPLES), ">u2")
    text, terms, counts = _terms(texts)
    if not len(text):
        return out
    heads = np.flatnonzero(np.concatenate(([True], text[1:] != text[:-1])))
    owners = text[heads]
    heavy = np.flatnonzero(counts > 1)
    log_weight = np.log(counts[heavy])
    if len(heavy):
        heavy_text = text[heavy]
        heavy_heads = np.flatnonzero(np.concatenate(([True], heavy_text[1:] != heavy_text[:-1])))
        heavy_owners = np.searchsorted(owners, heavy_text[heavy_heads])
    for k in range(SAMPLES):
        draws = (terms ^ _SEEDS[0, k]) * (_SEEDS[1, k] | np.uint64(1))
        if len(heavy):
            packed = np.full(len(owners), np.iinfo(np.uint64).max)
            packed[heavy_owners] = np.minimum.reduceat(_heavy(draws[heavy], log_weight), heavy_heads)
            draws[heavy] = np.iinfo(np.uint64).max
        least = np.minimum.reduceat(draws, heads)
        marks = _mark(least)
        if len(heavy):
            marks = np.where((least | _LOW) < packed, marks, packed & _LOW)
        out[owners, k] = marks
    return out


def fingerprints_of(texts: list[str | None]) -> list[str]:
    """Fingerprints of a list of texts: ``SAMPLES`` marks of four hex digits each. Null counts as empty."""
    out: list[str] = []
    block: list[bytes] = []
    held = 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        block.append(data)
        held += len(data)
        if held >= BLOCK_BYTES:
            out += [s.tobytes().hex() for s in signatures(block)]
            block, held = [], 0
    return out + ([s.tobytes().hex() for s in signatures(block)] if block else [])


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text column."""
    return F.arrow_udf(lambda texts: pa.array(fingerprints_of(texts.to_pylist()), pa.string()), "string")(text)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal marks of two fingerprints: an estimate of the texts' weighted Jaccard similarity."""
    same = lambda i: (F.substring(a, i * 4 + 1, 4) == F.substring(b, i * 4 + 1, 4)).cast("int")
    return sum((same(i) for i in range(1, SAMPLES)), same(0)) / F.lit(float(SAMPLES))
