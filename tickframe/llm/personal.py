"""Personal data in texts: fixed patterns, and further spans found by weak supervision.

E-mail addresses, IP addresses, card numbers and phone numbers that fit their fixed patterns are always
reported. Looser patterns propose more candidates: addresses written out against harvesting, phone
numbers without a country code, account numbers. Nobody has labelled them, so labelers vote:

* regex labelers look at the form of the span and at its check digits,
* gazetteer labelers look parts of it up (calling codes, top-level domains, issuers, countries),
* context labelers look at the words and characters around it.

Each labeler votes yes or no or abstains. Expectation-maximisation over the counts of all vote patterns of
the corpus estimates how reliable each labeler is and how likely each pattern is to be personal data. These
probabilities train a logistic classifier on the votes and the span's shape, which has the last word.

Only counts of feature patterns reach the driver; their number depends on the features, not on the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.storage import limit_batches, read_corpus_table, stored

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "written_email", "local_phone", "account")
#: Candidates of the looser patterns are reported from this probability on.
PROBABILITY = 0.7

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_NUMBER = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

_WRITTEN_AT = re.compile(r"\x20?[\[({]\x20?(?:at|AT|@)\x20?[\])}]\x20?")
_WRITTEN_DOMAIN = re.compile(r"[A-Za-z0-9-]{1,63}(?:(?:\x20?[\[({]\x20?(?:dot|DOT|\.)\x20?[\])}]\x20?|\.)[A-Za-z0-9-]{1,63})+")
_LOCAL_PHONE = re.compile(r"(?<![0-9+.-])\(?[0-9]{2,5}\)?[\x20/.-]{1,2}[0-9]{3,4}[\x20.-][0-9]{3,5}(?![0-9]|[.-][0-9])")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")

# International calling codes of one and two digits, and the first two digits of those with three.
CALLING_CODES = frozenset(
    "1 7 20 21 22 23 24 25 26 27 29 30 31 32 33 34 35 36 37 38 39 40 41 42 43 44 45 46 47 48 49 50 51 52 53 54 55 56 57 58 59 "
    "60 61 62 63 64 65 66 67 68 69 80 81 82 84 85 86 87 88 90 91 92 93 94 95 96 97 98 99".split()
)
GENERIC_DOMAINS = frozenset("com org net edu gov mil int info biz name pro mobi app dev io".split())
IBAN_COUNTRIES = frozenset(
    "AD AE AL AT AZ BA BE BG BH BR CH CR CY CZ DE DK DO EE ES FI FO FR GB GE GI GL GR GT HR HU IE IL IS IT JO KW KZ LB LI LT LU LV "
    "MC MD ME MK MR MT MU NL NO PK PL PS PT QA RO RS SA SE SI SK SM TN TR UA VG XK".split()
)
# Words that announce personal data, and words that announce other numbers, in English, French, German and Spanish.
CUES = frozenset(
    "mail email e-mail courriel correo contact contacto kontakt write call phone telephone telefon teléfono téléphone tel mobile handy fax "
    "whatsapp sms ip address adresse dirección card carte karte tarjeta visa mastercard account compte konto cuenta iban".split()
)
COUNTER_CUES = frozenset(
    "version versión release isbn issn doi page pages seite página section article artikel artículo chapter kapitel license licence "
    "order invoice figure table eur usd total price prix preis precio".split()
)
_WORD = re.compile(r"[^\W\d_]+(?:-[^\W\d_]+)*")
_CONTEXT = 40

LABELERS = ("form", "check_digits", "gazetteer", "cue", "stands_alone", "varied")
_NO, _YES, _ABSTAIN = range(3)
# Features are numbered: first the kind, then three for each labeler, then the shape.
_VOTES = len(KINDS)
_SHAPE = _VOTES + 3 * len(LABELERS)
_FEATURES = _SHAPE + 9


def luhn(digits: str) -> bool:
    """True if the digits pass the Luhn check."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", at + 1)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of everything that fits the fixed patterns, in order."""
    found = [(a, 0, b) for a, b in _emails(text)]
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(x) <= 3 and int(x or 0) <= 255 for x in (p.lstrip("0") for p in m[0].split("."))):
                found.append((m.start(), 1, m.end()))
        for m in _NUMBER.finditer(text):
            if m.end() - m.start() >= 14 and 14 <= len(d := _digits(m[0])) <= 19 and luhn(d):
                found.append((m.start(), 2, m.end()))
        for m in _PHONE.finditer(text):
            if 10 <= len(_digits(m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def candidate_spans(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Spans of the looser patterns that touch neither ``taken`` nor each other."""
    proposed = []
    done = 0
    for at in _WRITTEN_AT.finditer(text):
        start = at.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _WRITTEN_DOMAIN.match(text, at.end()) if start < at.start() else None
        if domain:
            done = domain.end()
            proposed.append((start, 4, done))
    if _DIGIT.search(text):
        proposed += [(m.start(), 6, m.end()) for m in _IBAN.finditer(text)]
        proposed += [(m.start(), 5, m.end()) for m in _LOCAL_PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 12]
        proposed += [(m.start(), 6, m.end()) for m in _NUMBER.finditer(text) if m.end() - m.start() >= 9 and 9 <= len(_digits(m[0])) <= 19]
    free, last = [], -1
    # At one place fixed patterns go first, then the kinds in the order above.
    for start, order, kind, end in sorted([(s, 0, k, e) for s, k, e in taken] + [(s, 1 + i, k, e) for i, (s, k, e) in enumerate(proposed)]):
        if order and start >= last:
            free.append((start, kind, end))
        elif not order:
            while free and free[-1][2] > start:
                free.pop()
        last = max(last, end)
    return free


def _form(kind: int, span: str, digits: str) -> int:
    if kind in (0, 4):
        return _YES if re.search(r"[A-Za-z]{2,}$", span) else _NO
    if kind == 1:
        return _YES
    low, high = (13, 19) if kind in (2, 6) else (10, 15)
    return _YES if low <= len(digits) <= high or span[:1].isalpha() else _NO


def _check_digits(kind: int, span: str, digits: str) -> int:
    if span[:1].isalpha() and kind == 6:
        compact = span.replace(" ", "")
        return _YES if int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1 else _NO
    # A number that fails is no card, but may be another account.
    return _YES if kind in (2, 6) and luhn(digits) else _ABSTAIN


def _gazetteer(kind: int, span: str, digits: str) -> int:
    if kind in (0, 4):
        top = re.split(r"[^A-Za-z0-9-]+", span)[-1].lower()
        known = top in GENERIC_DOMAINS or len(top) == 2 and top.isalpha()
    elif kind == 1:
        known = not span.startswith(("0.", "10.", "127.", "192.168.", "255."))  # networks without a public host
    elif kind == 3:
        known = digits[:1] in CALLING_CODES or digits[:2] in CALLING_CODES
    elif span[:1].isalpha():
        known = span[:2] in IBAN_COUNTRIES
    else:
        return _ABSTAIN if kind == 5 else _YES if digits[0] in "23456" else _ABSTAIN  # issuers of payment cards
    return _YES if known else _NO


def _cue(before: str) -> int:
    for word in reversed(_WORD.findall(before.lower())):
        if word in CUES:
            return _YES
        if word in COUNTER_CUES:
            return _NO
    return _ABSTAIN


def features(text: str, kind: int, start: int, end: int) -> list[int]:
    """Feature numbers of a span: its kind, one for each labeler's vote, and its shape."""
    span = text[start:end]
    digits = _digits(span)
    left, right = text[start - 1 : start], text[end : end + 1]
    glued = left.isalnum() or right.isalnum() or left in tuple("_=#\"'$€/") or right in tuple("_=\"'%€/")
    votes = (
        _form(kind, span, digits), _check_digits(kind, span, digits), _gazetteer(kind, span, digits), _cue(text[max(0, start - _CONTEXT) : start]),
        _NO if glued else _YES, _NO if digits and len(set(digits)) < 3 else _ABSTAIN,
    )
    shape = (min(len(digits) // 4, 4), 5 + min(len(re.findall(r"[^A-Za-z0-9]+", span)), 3))
    return [kind, *(_VOTES + 3 * i + v for i, v in enumerate(votes)), *(_SHAPE + s for s in shape)]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("features", pa.list_(pa.int32()))])
    for batch in batches:
        rows = []
        for value in batch.column(1):
            text = value.as_py() or ""
            fixed = base_spans(text)
            found = sorted(fixed + candidate_spans(text, fixed))
            rows.append([{"kind": k, "start": a, "end": b, "features": features(text, k, a, b)} for a, k, b in found])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(span))], names=["doc_id", "spans"])


def estimate_labels(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that spans with each feature pattern are personal data, from the labelers' agreement alone.

    Each labeler that does not abstain is right with some probability on personal data, and with another on
    other spans. Both start at 0.8 and stay near it where there is little to learn from.
    """
    votes = patterns[:, 1 : 1 + len(LABELERS)] - _VOTES - 3 * np.arange(len(LABELERS))
    yes, no = votes == _YES, votes == _NO
    right = np.full((2, len(LABELERS)), 0.8)
    prior = np.full(len(KINDS), 0.5)
    kind = patterns[:, 0]
    for _ in range(rounds):
        on_true = yes @ np.log(right[1]) + no @ np.log(1 - right[1]) + np.log(prior[kind])
        on_false = no @ np.log(right[0]) + yes @ np.log(1 - right[0]) + np.log(1 - prior[kind])
        p = 1 / (1 + np.exp(np.clip(on_false - on_true, -50, 50)))
        for truth, weight, agree in ((1, counts * p, yes), (0, counts * (1 - p), no)):
            right[truth] = (weight @ agree + 16) / (weight @ (yes | no) + 20)
        prior = (np.bincount(kind, counts * p, len(KINDS)) + 2) / (np.bincount(kind, counts, len(KINDS)) + 4)
    return p


def train_classifier(patterns: np.ndarray, counts: np.ndarray, labels: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Weights of a logistic regression on the features, for labels that are probabilities (Newton's method)."""
    x = np.zeros((len(patterns), _FEATURES))
    np.put_along_axis(x, patterns, 1, axis=1)
    weights = np.zeros(_FEATURES)
    scale = counts / counts.sum() * min(counts.sum(), 10_000)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (scale * (labels - p)) - weights
        step = np.linalg.solve((x * (scale * p * (1 - p))[:, None]).T @ x + np.eye(_FEATURES), slope)
        weights += step / max(1.0, np.abs(step).max() / 4)
    return weights


def find_personal_data(docs: DataFrame, probability: float = PROBABILITY) -> DataFrame:
    """``doc_id, spans`` for every row: ``kind``, ``start``, ``end`` and ``probability`` of each span, in order.

    Places count code points from 0, ends are exclusive. Kinds are email, ip, card and phone for the fixed
    patterns (probability 1), and written_email, local_phone and account for spans that the trained classifier
    accepts; these never overlap the others. Null and empty texts have no spans. Rows with a null or repeated
    id, and repeated rows, are each reported; an empty table gives no rows. Other columns are ignored.
    """
    limit_batches(docs.sparkSession)
    spans = "array<struct<kind int, start bigint, end bigint, features array<int>>>"
    scanned = stored(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(_scan, f"doc_id bigint, spans {spans}"), "personal_spans")
    tally = scanned.select(F.explode("spans.features").alias("features")).groupBy("features").count().orderBy("features").collect()
    weights = np.zeros(_FEATURES)
    if tally:
        patterns, counts = np.array([r["features"] for r in tally]), np.array([r["count"] for r in tally], float)
        weights = train_classifier(patterns, counts, estimate_labels(patterns, counts))
    table = F.lit(weights.tolist())

    def judged(span: Column) -> Column:
        score = F.aggregate(span["features"], F.lit(0.0), lambda total, i: total + F.get(table, i))
        fixed = span["kind"] < len(BASE_KINDS)
        return F.struct(
            F.element_at(F.lit(list(KINDS)), span["kind"] + 1).alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
            F.when(fixed, 1.0).otherwise(1 / (1 + F.exp(-score))).alias("probability"),
        )

    return scanned.select("doc_id", F.filter(F.transform("spans", judged), lambda s: s["probability"] >= probability).alias("spans"))


def personal_data_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, places and a digest of the personal data in every document."""
    found = find_personal_data(read_corpus_table(spark, sf_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(of_kind(k)).cast("bigint").alias(f"n_{k}") for k in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(of_kind(*BASE_KINDS)), 256).alias("base_sha256"), listed("spans").alias("spans"))
