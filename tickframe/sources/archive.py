"""Downloaded archives of market data: one gzip CSV file per exchange, symbol, data type and day.

Files lie at ``<root>/<exchange>/<symbol>/<data type>/<anything>_<date>.csv.gz``, names percent-encoded where needed.
What a row belongs to is read from its own columns; the path only serves to choose files before any is opened.
Text comes back as it was written: quotes, commas and line breaks included.
"""

from __future__ import annotations

import datetime as dt
import os
import zlib
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.schemas import BOOK_SNAPSHOTS, TRADE_PRINTS

DATA_TYPES = {"trades": TRADE_PRINTS, "book_snapshot_25": BOOK_SNAPSHOTS}
FILE, LINE = "source_file", "bad_line"
_NAMES = "*.csv.gz"
# Bytes unpacked at a time while a file is tested.
_PIECE = 1 << 20


class ArchiveFile(NamedTuple):
    exchange: str
    symbol: str
    date: dt.date
    path: str


def archive_files(
    spark: SparkSession, root: str, data_type: str, exchange: str, symbol: str | None = None,
    start: dt.date | str | None = None, end: dt.date | str | None = None,
) -> list[ArchiveFile]:
    """The files of one exchange, one symbol (all if none is named) and the dates ``start`` to ``end``, by their names alone.

    Names match exactly, case included. No file is opened, and folders of other exchanges and symbols are not listed.
    """
    folder = lambda name: quote(name, safe=" ")
    pattern = os.path.join(root, folder(exchange), folder(symbol) if symbol is not None else "*", data_type, "*_????-??-??.csv.gz")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    first, last = (dt.date.fromisoformat(str(d)) if d is not None else None for d in (start, end))
    files = []
    for status in found:
        name = status.getPath().toString()
        try:
            date = dt.date.fromisoformat(name[-17:-7])
        except ValueError:
            continue
        if (first is None or date >= first) and (last is None or date <= last):
            files.append(ArchiveFile(exchange, unquote(name.split("/")[-3]), date, name))
    return files


def gzip_damage(content: bytes) -> str | None:
    """What is wrong with a gzip file, or None if all of it unpacks.

    Works piece by piece: neither the unpacked text nor the rest of the file is ever copied as a whole.
    """
    member = zlib.decompressobj(wbits=31)
    begun = False
    try:
        for at in range(0, len(content), _PIECE):
            rest = content[at : at + _PIECE]
            while rest:
                if member.eof:
                    member = zlib.decompressobj(wbits=31)
                member.decompress(rest, _PIECE)
                begun = True
                rest = member.unconsumed_tail or member.unused_data
        while begun and not member.eof and member.decompress(b"", _PIECE):
            pass  # text still held back
    except zlib.error as error:
        return str(error)
    return None if begun and member.eof else "truncated" if begun else "empty file"


def _paths(root: str, data_type: str, files: Sequence[ArchiveFile] | None) -> list[str]:
    """Folders of the whole archive, or ``files``. Spark lists path by path, so naming every file takes a task for each."""
    return [os.path.join(root, "*", "*", data_type)] if files is None else [f.path for f in files]


def unreadable_files(spark: SparkSession, root: str, data_type: str, files: Sequence[ArchiveFile] | None = None) -> DataFrame:
    """``source_file, reason`` of the archive files (or of ``files``) that do not unpack.

    A compressed file may have up to 2 GB.
    """

    @F.arrow_udf("string")
    def damage(contents: pa.Array) -> pa.Array:
        return pa.array([gzip_damage(c.as_py()) for c in contents], pa.string())

    if files is not None and not files:
        return spark.createDataFrame([], f"{FILE} string, reason string")
    read = spark.read.format("binaryFile").option("pathGlobFilter", _NAMES).load(_paths(root, data_type, files))
    return read.select(F.col("_metadata.file_path").alias(FILE), damage("content").alias("reason")).filter("reason IS NOT NULL")


def read_archive(spark: SparkSession, root: str, data_type: str, files: Sequence[ArchiveFile] | None = None) -> DataFrame:
    """Lines of all files of one data type (or of ``files`` only), with their file and, where a line does not fit the schema, its text.

    Fails if a file's header names other columns. Damaged files give what could be read before the damage.
    """
    schema = T.StructType([*DATA_TYPES[data_type].fields, T.StructField(LINE, T.StringType())])
    if files is not None and not files:
        return spark.createDataFrame([], T.StructType([*schema, T.StructField(FILE, T.StringType())]))
    lines = spark.read.schema(schema).options(
        header=True, enforceSchema=False, multiLine=True, quote='"', escape='"', nanValue="nan", ignoreCorruptFiles=True, columnNameOfCorruptRecord=LINE,
        pathGlobFilter=_NAMES,
    )
    return lines.csv(_paths(root, data_type, files)).withColumn(FILE, F.col("_metadata.file_path"))
