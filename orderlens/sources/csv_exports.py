"""Raw CSV files, each with its own header, as one table.

Platforms and spreadsheets save CSV files whose columns differ in number, order and spelling. The
whole text of a file is one value, with the file's particulars beside it. So every file is split,
its columns are found by name and its rows are lined up within one row of the table: any number of
files takes one pass without a shuffle, and Spark spreads the files over its tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.text import strip_ws
from orderlens.operators.cleaning import file_label
from orderlens.sources.tables import EXPORTED_TEXT_COLUMNS

# Cell texts that stand for a missing value, besides empty cells.
NULL_TOKENS = ("#N/A", "N/A", "n/a", "NA", "NaN", "nan", "NULL", "null")

# Headers that may hold the restaurant name, best first.
RESTAURANT_HEADERS = ("restaurant_name_std", "restaurant_name", "restaurant")

# The data columns of a roster. A spreadsheet program that saves a sheet again numbers repeated headers.
ROSTER_HEADERS = {"date": ("date",), "shift_start": ("shift_start", "shift_start.1"), "shift_end": ("shift_end", "shift_end.1"),
                  "shift_type": ("shift_type", "shift_type.1"), "hours": ("hours",)}

# A cell that begins with a quote ends at the next single one; other quotes are plain signs. All
# repetitions are possessive, so that no text makes the matching slow or deep.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+(?:"|\z)'
_RECORD = rf"(?:(?:{_QUOTED})?+[^,\r\n]*+(?:,|(?=[\r\n]|\z)))++"
_CELL = rf"((?:{_QUOTED})?+[^,]*+)(?:,|\z)"


def csv_records(text: Column) -> Column:
    """The lines of a CSV text that are not blank; line breaks in quoted cells don't end a line."""
    return F.filter(F.regexp_extract_all(text, F.lit(_RECORD), F.lit(0)), lambda record: record.rlike(r"\S"))


def csv_cells(record: Column) -> Column:
    """The unquoted cells of a CSV line; the text of each stays as it is."""
    def unquoted(cell: Column) -> Column:
        inner = F.regexp_replace(cell, r'(?s)\A"((?:[^"]|"")*+)(?:"|\z)', "$1")
        return F.when(cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(cell)

    return F.transform(F.regexp_extract_all(record, F.lit(_CELL), F.lit(1)), unquoted)


def header_name(cell: Column) -> Column:
    """A header in lower case, without outer white space and with ``_`` for each inner space."""
    return F.replace(F.lower(strip_ws(cell)), F.lit(" "), F.lit("_"))


def lined_up(files: DataFrame, headers: Mapping[str, Sequence[str]], keep: Sequence[str], row_col: str, drop_empty: bool = False,
             required: Sequence[str] = (), defaults: Mapping[str, Column] | None = None, null_tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """One row per line below the header of each file in ``content``, with the columns in ``headers``.

    Each column takes, file by file, the first of its headers that the file has, and of equal headers
    the leftmost; without one it is null or has its value in ``defaults``. With ``drop_empty``, columns
    without any value count as absent. ``row_col`` counts the lines of a file from 0, and the columns in ``keep`` stay. A file
    that lacks a column in ``required`` fails the job with an error that names both.
    """
    def cells(record: Column) -> Column:
        return F.transform(csv_cells(record), lambda cell: F.when((cell != "") & ~cell.isin(*null_tokens), cell))

    records = files.select(*keep, csv_records(F.col("content")).alias("records"))
    sheets = records.select(
        *keep, F.transform(csv_cells(F.coalesce(F.get("records", F.lit(0)), F.lit(""))), header_name).alias("header"),
        F.transform(F.slice("records", F.lit(2), F.size("records")), cells).alias("lines"))

    def place(names: Sequence[str]) -> Column:
        options = []
        for name in names:
            at = F.array_position("header", F.lit(name)).cast("int") - 1
            has_values = F.exists("lines", lambda line: F.get(line, at).isNotNull()) if drop_empty else F.lit(True)
            options.append(F.when((at >= 0) & has_values, at))
        return F.coalesce(*options)

    placed = sheets.select(*keep, "header", "lines", *(place(names).alias(f"{column}_at") for column, names in headers.items()))
    lines = F.col("lines")
    for column in required:
        what = F.concat(F.lit(f"no column {column} in the file with {keep[0]} "), F.col(keep[0]).cast("string"), F.lit("; it has "), F.array_join("header", ", "))
        lines = F.when(F.col(f"{column}_at").isNotNull(), lines).otherwise(F.raise_error(what))
    # the outer form, because for the plain one Spark would first parse all files to leave out those without lines
    rows = placed.select(*keep, *(f"{column}_at" for column in headers), F.posexplode_outer(lines).alias(row_col, "cells")).where(F.col(row_col).isNotNull())
    values = {column: F.get("cells", F.col(f"{column}_at")) for column in headers}
    for column, value in (defaults or {}).items():
        values[column] = F.when(F.col(f"{column}_at").isNull(), value).otherwise(values[column])
    return rows.select(*keep, F.col(row_col).cast("long").alias(row_col), *(value.alias(column) for column, value in values.items()))


def read_csv_files(spark: SparkSession, path: str, encoding: str = "utf-8") -> DataFrame:
    """Every file below ``path`` as one row: ``source_file, ingested_at, content``."""
    files = spark.read.option("encoding", encoding).text(path, wholetext=True, recursiveFileLookup=True)
    return files.select(F.col("_metadata.file_path").alias("source_file"),
                        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("ingested_at"), F.col("value").alias("content"))


def order_exports(files: DataFrame) -> DataFrame:
    """All orders in platform exports, with the columns of the table ``order_exports``.

    ``files`` has one row per file: ``file_id, source_file, ingested_at, customer_id, content``. All
    cells stay text. A file without a platform takes its name from ``source_file``.
    """
    headers = {column: (column,) for column in EXPORTED_TEXT_COLUMNS} | {"restaurant_name": RESTAURANT_HEADERS}
    keep = ["file_id", "source_file", "ingested_at", "customer_id"]
    rows = lined_up(files, headers, keep, "export_row", drop_empty=True, defaults={"platform": file_label(F.col("source_file"))})
    return rows.select("file_id", "source_file", "export_row", "ingested_at", "customer_id", *EXPORTED_TEXT_COLUMNS)


def roster_sheets(files: DataFrame) -> DataFrame:
    """All lines of work rosters saved as CSV; ``files`` has ``customer_id`` and ``content``.

    A side legend, which repeats the headers, is left out. Files that lack a date, start, end or type
    fail the job.
    """
    return lined_up(files, ROSTER_HEADERS, ["customer_id"], "sheet_row", required=("date", "shift_start", "shift_end", "shift_type"))
