"""Corpus operators against brute force, round trips and odd rows, on small invented texts."""

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tickframe.llm import chat, fingerprints, languages, packing, sharding, simhash, substrings, urls, warc
from tickframe.llm.components import connected_components
from tickframe.llm.decontaminate import benchmark_leaks, drop_contaminated

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, first string"


def words(rng, n, vocabulary=3000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def documents(spark, rows):
    """Documents with a column that clashes with names used inside the operators."""
    full = [(d, t, "en", s, None if t is None else len(t), "x") for d, t, s in rows]
    return spark.createDataFrame(full, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [words(rng, n) for n in (3, 60, 120, 300, 500, 80, 90)]
    shared = words(rng, 70)
    return [
        (1, base[0], "a"), (2, base[1], "a"), (3, base[1], "b"), (4, base[2] + " " + shared, "a"), (5, shared + "\n" + base[3], "b"),
        (6, base[4], None), (7, base[4].replace("w", "W", 3), "b"), (8, None, "a"), (9, "", "a"), (10, " \t\n", "a"),
        (11, "é " + base[5] + "  two  spaces", "a"), (12, "one", "b"), (12, "one", "b"), (None, base[6], "a"), (13, words(rng, 20000), "a"),
    ]


def test_components_match_a_plain_search(spark):
    rng = random.Random(1)
    pairs = [(rng.randrange(-60, 60), rng.randrange(-60, 60)) for _ in range(70)] + [(0, i) for i in range(200, 260)]
    root = {n: n for pair in pairs for n in pair}
    for _ in root:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    found = dict(connected_components(spark.createDataFrame(pairs, "node bigint, low bigint")).collect())
    assert {n: found.get(n, n) for n in root} == root


def test_fingerprint_links_find_every_close_pair(spark):
    rng = random.Random(2)
    values = {rng.getrandbits(64) for _ in range(300)}
    for v in list(values)[:100]:
        for k in (1, 3, 4, 5):
            values.add(v ^ sum(1 << b for b in rng.sample(range(64), k)))
    centre = rng.getrandbits(64)  # a crowded neighbourhood, more than one key's small group
    values |= {centre ^ (1 << a) ^ (1 << b) for a, b in itertools.combinations(range(64), 2)}
    values |= {0}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fp bigint"))
    rows = [tuple(r) for r in links.collect()]
    array = np.array(signed)
    assert all(int(np.bitwise_count(np.int64(a ^ b).view(np.uint64))) <= 4 for a, b in rows)

    def components(edges):
        root = {v: v for v in signed}

        def find(x):
            while root[x] != x:
                root[x] = root[root[x]]
                x = root[x]
            return x

        for a, b in edges:
            a, b = sorted((find(a), find(b)))
            root[b] = a
        return {v: find(v) for v in signed}

    near = ((v, w) for v in signed for w in array[np.bitwise_count((array ^ v).view(np.uint64)) <= 4].tolist())
    expected = components(near)
    assert components(rows) == expected
    short = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fp bigint"), to_smallest=True)
    assert components([tuple(r) for r in short.collect()]) == expected


def test_near_duplicates_on_odd_rows(spark, texts):
    rows = simhash.near_duplicate_groups(documents(spark, texts)).collect()
    group = {r.doc_id: r.component_id for r in rows}
    assert len(rows) == len(texts)
    assert group[3] == group[2] == 2 and group[7] == 6 and group[8] == group[9] == group[10] == 8
    assert {r.fingerprint for r in rows if r.doc_id in (8, 9, 10)} == {0}
    kept = simhash.drop_near_duplicates(documents(spark, texts))
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == SCHEMA.replace(" bigint", "").replace(" string", "").split(", ")
    assert sorted(i for i in ids if i) == [1, 2, 4, 5, 6, 8, 11, 12, 13] and ids.count(None) == 1


def test_documents_that_share_an_id_are_judged_by_their_texts(spark):
    rng = random.Random(8)
    a, b, c = (words(rng, 200) for _ in range(3))
    # Two unrelated texts and a copy of document 3 have the id 5; one of them comes twice.
    rows = [(3, a, "a"), (5, a.upper(), "a"), (5, b, "a"), (5, b, "a"), (5, c, "a"), (6, c + " ", "a")]
    kept = simhash.drop_near_duplicates(documents(spark, rows)).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == sorted([(3, a), (5, b), (5, c)])


def test_repeated_passages_match_brute_force(spark, texts):
    split = {d: re.findall(r"[^\x20\x09-\x0D]+", t or "") for d, t, _ in texts if d}
    first = {}
    for d in sorted(split):
        for i in range(len(split[d]) - 49):
            first.setdefault(tuple(split[d][i : i + 50]), d)
    expected = {}
    for d, ws in split.items():
        gone = {j for i in range(len(ws) - 49) if first[tuple(ws[i : i + 50])] < d for j in range(i, i + 50)}
        expected[d] = (len(ws), len(gone), [w for j, w in enumerate(ws) if j not in gone])
    rows = substrings.remove_repeats(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        if r.doc_id:
            assert (r.n_words, r.n_removed, (r.text or "").split()) == expected[r.doc_id]
    assert sum(e[1] for e in expected.values()) > 100


def test_benchmark_items_are_found_and_clean_documents_left(spark, texts):
    rng = random.Random(9)
    items = [(i, words(rng, n)) for i, n in enumerate((14, 30, 59, 30))] + [(8, None), (9, "too short")]
    edited = items[2][1].split()
    edited[-1] = "other"
    leaks = [
        (100, f"{texts[3][1]} {items[0][1].upper()}, {texts[1][1]}", "a"), (101, items[1][1].replace(" ", ", "), "a"),
        (102, " ".join(edited), "a"), (103, " ".join(items[3][1].split()[:12]) + " " + texts[5][1][:300], "a"),
    ]
    docs = documents(spark, texts + leaks)
    benchmark = spark.createDataFrame(items + items[:1], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, benchmark).collect()}
    assert found == {(100, 0), (101, 1), (102, 2)}
    assert drop_contaminated(docs, benchmark).count() == len(texts) + 1
    assert benchmark_leaks(docs, benchmark.limit(0)).count() == 0


def test_benchmark_items_shorter_than_a_shingle_are_found(spark):
    rows = [(1, "So: two WORDS, and two words", "a"), (2, "words two", "a"), (3, "我喜欢读书。你呢？", "a"), (4, "a b c d", "a"), (5, "", "a"), (6, "a b c", "a")]
    items = [(1, "Two words."), (2, "我喜欢读书"), (3, "a b c d"), (4, ""), (5, "?!"), (6, None), (7, "a b c d e")]
    docs, benchmark = documents(spark, rows), spark.createDataFrame(items, "item_id bigint, text string")
    found = sorted((r.doc_id, r.item_id, r.start, r.similarity) for r in benchmark_leaks(docs, benchmark).collect())
    assert found == [(1, 1, 1, 1.0), (3, 2, 0, 1.0), (4, 3, 0, 1.0)]
    assert sorted(r.doc_id for r in drop_contaminated(docs, benchmark).collect()) == [2, 5, 6]


def test_languages_of_held_out_text(spark):
    rng = random.Random(3)
    sounds = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "ein", "er"], "cc": ["eau", "oux", "ille", "que"]}
    make = lambda lang: " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(40))
    rows = [(i, make(lang), lang, None, 0, "x") for i, lang in enumerate(list(sounds) * 40)]
    rows += [(900, None, "aa", None, 0, "x"), (901, "12 34 !", None, None, 0, "x"), (902, "", "bb", None, 0, "x")]
    found = languages.identify_languages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert all(r.lang_pred == r.lang for r in found if r.doc_id < 900)
    assert {r.lang_pred for r in found if r.doc_id >= 900} == {"und"} and all(0 <= r.score <= 1 for r in found)
    assert any(r.held_out for r in found)
    unlabelled = spark.createDataFrame(rows[:5], SCHEMA).withColumn("lang", F.lit(None).cast("string"))
    assert {r.lang_pred for r in languages.identify_languages(unlabelled).collect()} == {"und"}


def test_documents_stay_when_no_language_can_be_learnt(spark, texts):
    docs = documents(spark, texts + [(30, "12 34 !", "a")])
    with_letters = Counter(d for d, t, _ in texts if d not in (8, 9, 10))
    for lang in ("en", None):
        kept = corpus_pipeline.keep_known_languages(spark, docs.withColumn("lang", F.lit(lang).cast("string")), "").collect()
        assert Counter(r.doc_id for r in kept) == with_letters and {r.lang for r in kept} == {lang}


def test_copies_do_not_crowd_out_other_texts_of_a_language(spark):
    rng = random.Random(6)
    single = [words(rng, 30) for _ in range(20)]
    # Every text that is copied also has copies with another ending, beyond the part that is used.
    copied = [words(rng, 400) for _ in range(5)]
    rows = [(t, "aa") for t in single] + [(t + end, "aa") for t in copied for end in ("", " x", " y") for _ in range(40)]
    sample = languages.sample_by_language(spark.createDataFrame(rows, "text string, lang string"))
    assert [lang for lang, _ in sample] == ["aa"]
    assert sorted(sample[0][1].split("\n")[1:]) == sorted(single + [t[:1200] for t in copied])


def test_suffix_automaton_knows_exactly_the_substrings():
    text = "abcbcabbacab"
    steps = languages.suffix_automaton([ord(c) for c in text])
    for n in range(1, 5):
        for candidate in map("".join, itertools.product("abc", repeat=n)):
            state = 0
            for c in candidate:
                state = steps[state].get(ord(c)) if state is not None else None
            assert (state is not None) == (candidate in text)


@pytest.mark.parametrize("targets", [None, {"a": 0.5, "b": 0.25}])
def test_packing_places_every_token_once(spark, texts, targets):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    rows = [r for r in texts if r[0] and r != (12, "one", "b")] + [(20, "a \n b   c <|endoftext|> it's\n\nx ", "b")]
    ids = {d: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for d, t, _ in rows}
    pieces = packing.pack_sequences(documents(spark, rows), folder, 256, targets).collect()
    read, sequences = defaultdict(list), defaultdict(list)
    for p in sorted(pieces, key=lambda p: p.start):
        assert p.start == len(read[p.doc_id]) and p.length == len(p.ids) > 0
        assert p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
        read[p.doc_id] += p.ids
        sequences[p.sequence_id].append((p.offset, p.length))
    assert read == ids
    for placed in sequences.values():
        ends = list(itertools.accumulate(n for _, n in sorted(placed)))
        assert [o for o, _ in sorted(placed)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert packing.pack_sequences(documents(spark, rows).limit(0), folder).count() == 0


def test_mixture_holds_in_every_full_sequence():
    totals = {"a": 60_000, "b": 30_000, "c": 10_000}
    mixture = packing.Mixture(totals, 1000)
    got = defaultdict(Counter)
    for source, total in totals.items():
        for _, length, sequence, _ in mixture.pieces(source, 0, total):
            got[sequence][source] += length
    assert all(abs(n[s] - n.total() * totals[s] / 100_000) <= 2 for n in got.values() for s in totals)


def test_fingerprints_estimate_weighted_similarity():
    rng = random.Random(4)
    a, b = words(rng, 400).split(), words(rng, 200).split()
    repeated = words(rng, 12).split() * 20

    def similarity(x, y):
        x, y = (Counter(tuple(t[i : i + 5]) for i in range(len(t) - 4)) for t in (x, y))
        return sum((x & y).values()) / sum((x | y).values())

    pairs = [(a, a[:200] + b), (a + repeated, a[:100] + repeated), (repeated, repeated * 3), (a, b)]
    texts = [" ".join(t).encode() for pair in pairs for t in pair]
    marks = fingerprints.signatures([*texts, b"", b"one", b"one"])
    for i, (x, y) in enumerate(pairs):
        assert abs((marks[2 * i] == marks[2 * i + 1]).mean() - similarity(x, y)) < 0.2
    assert not marks[-3].any() and (marks[-1] == marks[-2]).all()


def test_chat_round_trip(spark):
    # Turns made up for the test, some with the control strings of this and other templates in them.
    turns = [
        (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<|end|> <\\|end|> [\\\\INST]"), (1, 2, "assistant", None),
        (1, 3, "user", "<"), (2, 0, "assistant", ""), (2, 1, "user", "a<|turn|>b\n"), (None, 0, None, "x"), (3, None, "user", "$1 \\"),
    ]
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    read = chat.parse_conversations(chat.format_conversations(table))
    loss = chat.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")
    rows = {r.conv_id: r for r in read.select("*", loss).collect()}
    for conv in {t[0] for t in turns}:
        own = [(t[2] or "", t[3] or "") for t in turns if t[0] == conv]
        assert [tuple(t) for t in rows[conv].turns] == own
        assert rows[conv].loss == "".join(text for role, text in own if role == "assistant")
    assert rows[1].formatted.count("<|start|>") == 3


def test_archives_round_trip_and_salvage(spark, tmp_path):
    pages = [(1, "http://a/ b", "<p>é\n"), (2, None, "<p>é\n"), (3, "u", None), (4, "v", "WARC/1.1\r\n trap"), (5, "w", "x" * 100)]
    warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string").coalesce(1), str(tmp_path / "w"))
    rows = {r.record_id: r for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    assert all(r.kind == "record" for r in rows.values()) and len(rows) == 5
    assert rows["<urn:page:1>"].refers_to == "<urn:page:2>" and bytes(rows["<urn:page:2>"].payload) == "<p>é\n".encode()

    records = [warc.format_record(i, f"u{i}", f"page {i}".encode()) for i in range(4)]
    broken = records[1].replace(b"page 1", b"pagX 1")  # deliberately corrupted for the test
    found = list(warc.read_records(b"junk" + records[0] + broken + records[2] + records[3][:-9]))
    assert [f[0] for f in found] == ["gap", "record", "gap", "record", "gap"]
    assert [f[4] for f in found if f[0] == "record"] == [b"page 0", b"page 2"]
    assert found[2][2] - found[2][1] == len(broken)
    packed = [zlib.compressobj(wbits=31) for _ in records]
    members = [c.compress(r) + c.flush() for c, r in zip(packed, records)]
    found = list(warc.read_records(members[0] + members[1][:20] + members[2] + members[3]))
    assert [f[4] for f in found if f[0] == "record"] == [b"page 0", b"page 2", b"page 3"] and found[1][0] == "gap"
    assert list(warc.read_records(b"")) == []


def test_hilbert_neighbours_touch():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    order = np.argsort(sharding.hilbert_index(cells, 3))
    assert sorted(sharding.hilbert_index(cells, 3)) == list(range(512))
    assert (np.abs(np.diff(cells[order], axis=0)).sum(1) == 1).all()


def test_shards_hold_every_row(spark, texts, tmp_path):
    docs = documents(spark, texts)
    sharding.write_shards(docs, str(tmp_path / "s"), ["source", "n_chars"], 4)
    rows = spark.read.parquet(str(tmp_path / "s")).collect()
    key = lambda r: hashlib.sha256(repr((r.doc_id, r.text, r.source, r.first)).encode()).hexdigest()
    assert Counter(map(key, rows)) == Counter(map(key, docs.collect()))
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1 and len(slots) == 4


def test_url_rules(spark):
    listed = [
        (1, "HTTP://A.Example.NET/en/x?q=1", "a.example.net", "/en/x", "example.net/en/", "allow"), (2, "http://b.net#f", "b.net", "", None, None),
        (3, "http://b.net/x", "b.net", "/x", "net/", "block"), (4, "x://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
        (5, "x://notexample.com/de/", "notexample.com", "/de/", None, None), (6, None, "", "", None, None), (7, "no scheme", "", "", None, None),
        (8, "http://s.org/fr/?a://b", "s.org", "/fr/", "org/fr/", "allow"),
    ]
    # Made up for the test: one site is blocked wherever a rule fits, and also stands under another top-level name.
    bulk = [(100 + i, f"http://pills.shop.net/p/{i}") for i in range(40)] + [(200, "http://pills.shop.io/p/1"), (201, "http://fine.home.io/a/1")]
    pages = spark.createDataFrame([r[:2] for r in listed] + bulk, "page_id bigint, url string")
    found = {r.page_id: r for r in urls.filter_urls(pages).collect()}
    for page, _, host, path, rule, verdict in listed:
        r = found[page]
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict in ([verdict] if verdict else ["allow", "block"])
    assert found[200].verdict == "block" and found[201].verdict == "allow"
    assert urls.filter_urls(pages.limit(0)).count() == 0


def test_regular_strings_do_not_collide(spark):
    # Two texts whose words differ by one long regular string and its complement, on which polynomials modulo 2^64 agree.
    regular = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    rest = " ".join(f"w{i}" for i in range(49))
    rows = [(1, f"{regular} {rest}", "a"), (2, f"{regular.translate(str.maketrans('ab', 'ba'))} {rest}", "a"), (3, f"{regular}\t{rest}", "a")]
    assert {r.doc_id: r.n_removed for r in substrings.remove_repeats(documents(spark, rows)).collect()} == {1: 0, 2: 0, 3: 50}


def test_repeats_are_found_however_windows_are_dealt(spark, texts, monkeypatch):
    line = words(random.Random(10), 9)
    # A common line amid different words: its windows are spread over several buckets.
    rows = texts + [(100 + i, f"{words(random.Random(i), 60)} {line} {words(random.Random(i % 20), 60)}", "a") for i in range(40)]
    result = lambda: sorted((r.doc_id or 0, r.n_words, r.n_removed, r.text or "") for r in substrings.remove_repeats(documents(spark, rows)).collect())
    expected = result()
    monkeypatch.setattr(substrings, "BUCKET_WINDOWS", 50)
    assert result() == expected and sum(r[2] for r in expected) > 1000


@pytest.mark.parametrize("operator", [
    substrings.remove_repeats, simhash.drop_near_duplicates, lambda docs: drop_contaminated(docs, docs.selectExpr("doc_id AS item_id", "text").where("doc_id = 2")),
])
def test_columns_with_any_name_pass_through(spark, texts, operator):
    names = ["_id", "_key", "_text", "_copy", "_made_0", "_MADE_1"]
    table = documents(spark, texts).withColumns({n: F.col("first") for n in names})
    done = operator(table)
    assert set(table.columns) <= set(done.columns) and {r["_id"] for r in done.collect()} == {"x"}


def test_text_columns_are_ordered_by_their_whole_values(spark, tmp_path):
    rows = [(i, "t", f"https://www.site{i % 8}.org") for i in range(800)]
    table = documents(spark, rows).withColumns({n: F.lit(1) for n in ("_curve", "_tie", "_row", "_at", "_made_2")})
    sharding.write_shards(table, str(tmp_path / "s"), ["source"], 8, neighbours="text")
    shards = spark.read.parquet(str(tmp_path / "s")).groupBy("shard").agg(F.countDistinct("source").alias("n")).collect()
    assert [r.n for r in shards] == [1] * 8


def test_very_long_white_space_is_tokenised():
    encoder = packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    read = lambda text: np.frombuffer(encoder.encode(text), "<u2").tolist()
    for blank in (" ", "\n", " \n\n"):
        short, long = (read(f"a <|endoftext|>{blank * n}b c") for n in (30_000, 1_500_000))
        assert len(long) > len(short) and encoder.encoding.decode(long) == f"a <|endoftext|>{blank * 1_500_000}b c"
        assert long[:9] == short[:9] and long[-3:] == short[-3:]


def test_every_operator_takes_empty_tables(spark, texts, tmp_path):
    empty = documents(spark, texts).limit(0)
    assert substrings.remove_repeats(empty).isEmpty() and simhash.near_duplicate_groups(empty).isEmpty()
    assert simhash.drop_near_duplicates(empty).isEmpty() and languages.identify_languages(empty).isEmpty()
    sharding.write_shards(empty, str(tmp_path / "shards"), ["source", "n_chars"])
    assert chat.format_conversations(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")).isEmpty()


def test_pipeline_from_end_to_end(spark, tmp_path):
    rng = random.Random(15)
    base = [words(rng, 200) for _ in range(12)]
    shared, item = words(rng, 60), words(rng, 30)
    rows = [(i, t, "a") for i, t in enumerate(base)]
    rows += [(20, base[0] + " w1", "b"), (21, f"{words(rng, 80)} {shared}", "b"), (22, f"{shared} {words(rng, 80)}", "b"), (23, f"{words(rng, 80)} {item}", "b")]
    rows += [(24, None, "a"), (25, "12 34 !", "a")]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # A near copy, the benchmark leak and the rows without letters go; the repeated passage stays once.
    assert {p.doc_id for p in pieces} == {*range(12), 21, 22}
    encoder = packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    read = {d: encoder.encoding.decode(sum((list(p.ids) for p in sorted(pieces, key=lambda p: p.start) if p.doc_id == d), [])[:-1]) for d in (0, 21, 22)}
    assert read == {0: base[0], 21: rows[13][1], 22: rows[14][1].removeprefix(shared + " ")}
