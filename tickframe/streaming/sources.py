"""Streaming reads of landed tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickframe.schemas import TABLES
from tickframe.sources.stores import is_folder
from tickframe.sources.tables import table_path

#: Bytes of files that one micro-batch takes at most (a single larger file is taken whole).
BATCH_BYTES = 1 << 30


def read_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None, with_position: bool = False
) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``folder``.

    The table is the folder ``name.parquet`` (or ``name``) if there is one, else the file ``name.parquet``
    together with the files ``name-….parquet`` that land beside it. ``with_position`` adds ``file_name`` and
    ``row_index``, which tell in what order rows were landed.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
    for path in (table_path(folder, name), os.path.join(folder, name)):
        if is_folder(spark, path):
            rows = reader.parquet(path)
            break
    else:
        rows = reader.option("pathGlobFilter", f"{{{name}.parquet,{name}-*.parquet}}").parquet(folder)
    return rows.select("*", "_metadata.file_name", "_metadata.row_index") if with_position else rows
