"""Archives of gzip CSV files: text unchanged, damage reported, the rest loaded."""

import gzip
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tickframe.plans.archive import archive_replay_job, import_archive_job
from tickframe.schemas import TRADE_PRINTS
from tickframe.sources.archive import gzip_damage, read_archive, unreadable_files

TRADES = "exchange,symbol,timestamp,local_timestamp,id,side,price,amount\n"
BOOKS = "exchange,symbol,timestamp,local_timestamp,asks,bids\n"


def put(root, data_type, name, text, cut=0, exchange="e", symbol="0700"):
    folder = os.path.join(root, exchange, symbol, data_type)
    os.makedirs(folder, exist_ok=True)
    packed = gzip.compress(text.encode())
    with open(os.path.join(folder, name + ".csv.gz"), "wb") as file:
        file.write(packed[: len(packed) - cut])


@pytest.mark.parametrize("content, damaged", [
    (gzip.compress(b"a" * 5_000_000), False), (gzip.compress(b"a") + gzip.compress(b"b"), False), (gzip.compress(b"abc" * 99)[:-9], True), (b"plain text", True), (b"", True),
])
def test_gzip_damage(content, damaged):
    assert (gzip_damage(content) is not None) == damaged


def test_damage_is_reported_and_the_rest_loaded(spark, scratch):
    # Made up for the test, with a line that does not parse and a file cut short.
    put(scratch, "trades", "day1", TRADES + 'e,0700,1000000,1000001,"a ""b"", c",buy,1.5,2\ne,0700,oops,1,x,buy,1,1\ne,0700,2000000,1,007,sell,,1\n')
    put(scratch, "trades", "day2", TRADES + "e,0700,86400000000,1,y,buy,1,1\n", cut=6)
    put(scratch, "trades", "day3", TRADES + "e,0700,172800000000,1,z,buy,1,1\n")
    put(scratch, "book_snapshot_25", "day1", BOOKS + 'e,0700,1000000,1000001,"[[2, ""3""]]","[[1, 4]]"\n')
    out = os.path.join(scratch, "out")
    rows = import_archive_job(spark, scratch, out).orderBy("data_type", "ts").collect()
    assert [(r.data_type, r.symbol, r.id, r.best_bid, r.ask_size) for r in rows] == [
        ("book_snapshot_25", "0700", None, 1.0, 3.0), ("trades", "0700", 'a "b", c', None, None), ("trades", "0700", "z", None, None)
    ]
    count = lambda name: spark.read.parquet(os.path.join(out, name)).count()
    assert (count("unreadable/trades"), count("unreadable/book_snapshot_25"), count("bad_lines/trades"), count("unpaired")) == (1, 0, 1, 1)


def test_every_line_is_stored_once_under_its_outcome(spark, scratch):
    # Made up for the test: valid trades, one without a price, one line and one order book that do not parse.
    lines = "".join(f"e,0700,{i},{i},x,buy,1,1\n" for i in range(1, 101)) + "e,0700,101,101,x,buy,,1\n"
    put(scratch, "trades", "day1", TRADES + lines + "e,0700,oops,1,x,buy,1,1\n")
    put(scratch, "book_snapshot_25", "day1", BOOKS + 'e,0700,1,1,"[[2, 3]]",oops\n')
    out = os.path.join(scratch, "out")
    assert import_archive_job(spark, scratch, out).count() == 101
    rows = lambda folder: sum(pq.ParquetFile(file).metadata.num_rows for file in Path(out, folder).rglob("*.parquet"))
    assert [rows(f"trades/outcome={o}") for o in ("stored", "rejected", "bad_line")] == [100, 1, 1]
    assert rows("books/outcome=stored") == 1 and rows(".") == 105  # with the list of bad lines and the rejected order book
    (book,) = spark.read.parquet(f"{out}/books/outcome=rejected").select("bids", "asks", "reason").collect()
    assert tuple(book) == ("oops", "[[2, 3]]", "bids_unparseable")

    # The repaired file replaces what was stored of its day, bad lines included.
    put(scratch, "trades", "day1", TRADES + "e,0700,5,5,y,buy,1,1\n")
    again = import_archive_job(spark, scratch, out)
    assert [r.id for r in again.where("data_type = 'trades'").collect()] == ["y"]
    assert spark.read.parquet(f"{out}/bad_lines/trades").count() == 0


def test_replay_bars_come_from_the_chosen_files_only(spark, scratch):
    # Made up for the test. Only the second to fourth of June are asked for; every other file is damaged.
    day = 1_748_736_000_000_000  # 2025-06-01
    trade = lambda d, price=2: TRADES + f"e,0700,{day + d * 86_400_000_000},0,x,buy,{price},1\n"
    book = lambda d: BOOKS + f'e,0700,{day + d * 86_400_000_000},0,"[[3, 1]]","[[1, 4]]"\n'
    for d in (1, 2, 3):
        put(scratch, "trades", f"t_2025-06-0{d + 1}", trade(d, 2 if d < 3 else 0))
    put(scratch, "book_snapshot_25", "b_2025-06-02", book(1))
    put(scratch, "book_snapshot_25", "b_2025-06-04", book(3))
    for data_type, text in (("trades", trade(0)), ("book_snapshot_25", book(0))):
        put(scratch, data_type, "x_2025-06-01", text, cut=8)
        put(scratch, data_type, "x_2025-06-02", text, cut=8, exchange="E")
    run = lambda out, **chosen: archive_replay_job(spark, scratch, os.path.join(scratch, out), start="2025-06-02", end="2025-06-04", every="1s", **chosen)
    rows = run("all", exchange="e").orderBy("date").collect()
    assert [(str(r.date), r.status, r.bars, r.amount) for r in rows] == [("2025-06-02", "built", 1, 1.0), ("2025-06-03", "no_book", 0, None), ("2025-06-04", "empty", 0, None)]
    assert run("one", exchange="e", symbol="0700").count() == 3 and run("none", exchange="e", symbol="700").count() == 0
    assert spark.read.parquet(os.path.join(scratch, "all", "unreadable", "trades")).count() == 0
    damaged = run("damaged", exchange="E").collect()
    assert [(r.status, r.bars) for r in damaged] == [("empty", 0)]


def _jobs(spark, name, action):
    """How many Spark jobs ``action`` starts."""
    spark.sparkContext.setJobGroup(name, name)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))


def test_many_files_of_a_folder_are_listed_at_once(spark, scratch):
    for i in range(40):
        put(scratch, "trades", f"day{i}", TRADES + f"e,0700,{i * 86400000000},1,x,buy,1,1\n")
    assert _jobs(spark, "list lines", lambda: read_archive(spark, scratch, "trades")) == 0
    assert _jobs(spark, "list files", lambda: unreadable_files(spark, scratch, "trades")) == 0
    assert read_archive(spark, scratch, "trades").count() == 40
