"""Sheet grids from CSV dumps of workbook sheets.

The first field of a record holds its row number in the sheet, the others are the
row's cells, however many. The result has the grid shape that the sheet operators
take: (file_id, sheet, row_idx, cells ARRAY<STRING>).
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROW_NUMBER = re.compile(r"-?[0-9]{1,18}")
#: Stands for a carriage return that ends no line while a record is read.
LONE_RETURN = "\ue00d"


def records(content: str) -> Iterator[tuple[int, list[str | None]]]:
    """Row number and cells of each numbered record; empty cells are null."""
    csv.field_size_limit(2**31 - 1)
    text = re.sub(r"\r(?!\n)", LONE_RETURN, content.removeprefix("\ufeff"))
    for first, *cells in filter(None, csv.reader(re.findall(r"[^\n]*\n|[^\n]+", text))):
        if ROW_NUMBER.fullmatch(first):
            yield int(first), [cell.replace(LONE_RETURN, "\r") or None for cell in cells]


def _grids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.int64(), pa.string(), pa.int64(), pa.list_(pa.string())]
    for batch in batches:
        for file_id, sheet, content in zip(*(c.to_pylist() for c in batch.columns)):
            rows = [(file_id, sheet, *record) for record in records(content or "")]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, types)]
            yield pa.record_batch(columns, ["file_id", "sheet", "row_idx", "cells"])


def grids_of_dumps(dumps: DataFrame) -> DataFrame:
    """Grids of a table of dumps: file_id, sheet and the CSV text in ``content``."""
    schema = "file_id long, sheet string, row_idx long, cells array<string>"
    return dumps.select("file_id", "sheet", "content").mapInArrow(_grids, schema)


def read_sheet_csv(spark: SparkSession, path: str, sheet: str = "YTD Pipeline") -> DataFrame:
    """Grids of a folder (or glob) of CSV files, one per sheet. The file id is a
    stable hash of the file's path."""
    files = spark.read.text(path, wholetext=True)
    return grids_of_dumps(files.select(F.xxhash64("_metadata.file_path").alias("file_id"), F.lit(sheet).alias("sheet"), F.col("value").alias("content")))
