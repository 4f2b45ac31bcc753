"""Ranked search, source divergence and personal data against SQL, plain versions and odd rows."""

import os
import random
import re

import duckdb
import numpy as np
import pytest

from compare import diff
from tickframe.llm import divergence, lexical, personal

SCHEMA = "doc_id bigint, text string, lang string, source string, score string, term string"


def docs_frame(spark, rows):
    """Documents with columns that clash with names used inside the operators."""
    return spark.createDataFrame([(d, t, lang, source, "x", "y") for d, t, lang, source in rows], SCHEMA)


def corpus(root):
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query, sql", [
    (lexical.lexical_ranking_query, lexical.LEXICAL_RANKING_SQL), (divergence.source_divergence_query, divergence.SOURCE_DIVERGENCE_SQL),
])
def test_queries_match_their_sql(spark, data_dir, scale, query, sql):
    root = os.path.join(data_dir, scale)
    problems = diff(query(spark, root), corpus(root), sql)
    assert not problems, "\n".join(problems)


def test_search_is_exact_however_blocks_and_query_groups_are_cut(spark, monkeypatch):
    rng = random.Random(11)
    word = lambda: f"w{int(rng.paretovariate(0.6)) % 400}"
    rows = [(i, " ".join(word() for _ in range(rng.randrange(1, 60))), "en", "a") for i in range(400)]
    rows += [(500 + i, rows[7][1], "en", "a") for i in range(30)] + [(900, None, "en", "a"), (901, "", "en", "a"), (902, "!?", "en", "a")]
    items = [(i, " ".join(word() for _ in range(12))) for i in range(25)] + [(50, rows[7][1].upper()), (51, None), (52, "absent"), (None, "w1 w2")]
    table, asked = docs_frame(spark, rows), spark.createDataFrame(items, "item_id bigint, text string")
    con = duckdb.connect()
    con.register("documents", table.toPandas()), con.register("benchmark", asked.toPandas())
    assert not diff(lexical.rank_documents(table, asked), con, lexical.LEXICAL_RANKING_SQL)

    made = lambda texts, size: [texts[i : i + size] for i in range(0, len(texts), size)]
    names = sorted({w for _, t, _, _ in rows for w in lexical.terms_of((t or "").encode())})
    code = {w: i for i, w in enumerate(names)}
    counted = [(d, lexical.terms_of((t or "").encode())) for d, t, _, _ in rows if lexical.terms_of((t or "").encode())]
    total = sum(len(ws) for _, ws in counted)
    held = np.bincount([code[w] for _, ws in counted for w in set(ws)])
    weights = (1000 * np.log((2 * len(counted) + 2) / (2 * held + 1))).astype(np.int64)
    query = np.array(sorted({code[w] for w in lexical.terms_of(rows[7][1].encode())}, key=lambda i: held[i]))
    results = set()
    for size in (3, 50, 1000):
        best = lexical.Best(10)
        for part in made(counted, size):
            row = lexical._index_block([d for d, _ in part], [len(ws) for _, ws in part], [lexical.Counter(code[w] for w in ws) for _, ws in part])
            lexical.Block(dict(zip(lexical._INDEX_ARROW.names, row)), len(counted), total, weights).search(query, best)
        results.add((tuple(best.ids), tuple(best.scores)))
    assert len(results) == 1 and next(iter(results))[0][:3] == (7, 500, 501)

    monkeypatch.setattr(lexical, "QUERY_CHARS", 100)
    assert not diff(lexical.rank_documents(table, asked), con, lexical.LEXICAL_RANKING_SQL)
    assert lexical.rank_documents(table.limit(0), asked).count() == lexical.rank_documents(table, asked.limit(0)).count() == 0


def test_rows_without_an_id_are_ranked_last_among_equals(spark):
    table = docs_frame(spark, [(None, "a b", "x", "y"), (5, "a b", "x", "y"), (5, "a b", "x", "y"), (1, "c", "x", "y"), (2, "d", "x", "y")])
    found = lexical.rank_documents(table, spark.createDataFrame([(1, "A!")], "item_id bigint, text string")).orderBy("rank").collect()
    assert [r.doc_id for r in found] == [5, 5, None] and len({r.score for r in found}) == 1


def test_divergence_on_odd_rows(spark, monkeypatch):
    rng = random.Random(12)
    word = lambda: rng.choice(["Été", "a\x00b", "don't", "x9y", "über", "日本", "AA", "b", "c", "d"])
    rows = [(i, " ".join(word() for _ in range(rng.randrange(30))), rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s3", None, "日"])) for i in range(300)]
    rows += [(400, None, "fr", "s1"), (401, "", "fr", "s2"), (402, "only once", "es", "s1"), (403, "123", "de", "bare")]
    table = docs_frame(spark, rows)
    con = duckdb.connect()
    con.register("documents", table.toPandas())
    assert not diff(divergence.source_divergence(table), con, divergence.SOURCE_DIVERGENCE_SQL)
    monkeypatch.setattr(divergence, "SHARD_ROWS", 7)
    assert not diff(divergence.source_divergence(table), con, divergence.SOURCE_DIVERGENCE_SQL)
    assert divergence.source_divergence(table.limit(0)).count() == 0


def test_smoothed_probabilities_do_not_overflow():
    counts, total = np.array([0, 5, 10**14, 7 * 10**14]), 10**15 + 3
    assert divergence.smoothed(counts, np.int64(total)).tolist() == [1 + 10**9 * (int(c) + 1) // total for c in counts]


def plain_base_spans(text):
    """The fixed patterns by their definitions, without regard to speed."""
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(x) <= 255 for x in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        doubled = [sum(divmod(d * 2, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))]
        if 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0:
            found.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def test_fixed_patterns_match_their_definitions():
    rng = random.Random(13)
    # Made up for the test: fragments that join into addresses and numbers in all sorts of wrong ways.
    pieces = ["a@b.c", "@", ".", "x", "-", "_", "%", "+", "1", "23", "255", "256", "0007", "1.2.3.4", "+49 ", "(30) ", " ", "4111111111111111", "é", "日", "@b.c", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randrange(1, 14)))
        assert personal.base_spans(text) == plain_base_spans(text), text
    for text in ("1" * 200_000, "a" * 200_000 + "@", "+1" + " " * 200_000, "1." * 100_000, "a@" * 100_000, "1 " * 100_000):
        personal.candidate_spans(text, personal.base_spans(text))


def test_voters_teach_the_classifier_to_tell_personal_data(spark):
    rng = random.Random(14)
    number = lambda n: "".join(rng.choices("0123456789", k=n))
    # All names, addresses and numbers are made up for the test.
    true = {
        "written_email": lambda: f"mail me: {rng.choice(['jo', 'ann.b'])} [at] host{number(1)} [dot] com",
        "local_phone": lambda: f"phone (0{number(2)}) 555-{number(4)}", "account": lambda: f"account {rng.choice('3456')}{number(15)} is mine",
    }
    false = {"account": lambda: f"version x{number(12)}", "local_phone": lambda: f"release price_{number(3)} {number(3)} {number(4)}"}
    rows, expected = [], {}
    for i in range(600):
        kind, make = rng.choice(list(true.items()) if i % 2 else list(false.items()))
        rows.append((i, f"é some words {make()} and more", "en", "a"))
        expected[i] = {kind} if i % 2 else set()
    rows += [(1000, None, "en", "a"), (1001, "", "en", "a"), (1002, "call +1 (202) 555-0143 or a@b.org", "en", "a"), (None, "a@b.org", "en", "a")]
    found = {r.doc_id: r.spans for r in personal.find_personal_data(docs_frame(spark, rows)).collect()}
    assert len(found) == len(rows) and found[1000] == found[1001] == []
    assert [(s.kind, s.start, s.end) for s in found[1002]] == [("phone", 5, 22), ("email", 26, 33)] and found[None][0].kind == "email"
    judged = [({s.kind for s in found[i] if s.probability < 1}) == kinds for i, kinds in expected.items()]
    assert sum(judged) > 0.95 * len(judged)
    assert personal.find_personal_data(docs_frame(spark, rows).limit(0)).count() == 0
