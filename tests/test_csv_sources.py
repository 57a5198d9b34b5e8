"""Raw CSV files against Python's own CSV reader, and the jobs that read the resulting tables.

All file contents written here are made up for the tests.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from orderlens.plans import ingest, orders, roster_jobs
from orderlens.sources import csv_exports
from orderlens.sources.tables import EXPORTED_TEXT_COLUMNS

NULLS = {"", "#N/A", "N/A", "n/a", "NA", "NaN", "nan", "NULL", "null"}


def _sheet(content: str) -> tuple[list[str], list[list[str | None]]]:
    """Header names and cells by Python's CSV reader; lines without any visible sign don't count."""
    lines = [line for line in csv.reader(io.StringIO(content, newline="")) if "".join(line).strip() or len(line) > 1]
    header = [name.strip().lower().replace(" ", "_") for name in lines[0]] if lines else []
    return header, [[None if cell in NULLS else cell for cell in line] for line in lines[1:]]


def _cell(line: list, at: int | None):
    return line[at] if at is not None and at < len(line) else None


def _expected_orders(file) -> list[tuple]:
    header, lines = _sheet(file.content)

    def place(*names):
        for name in names:
            at = header.index(name) if name in header else None
            if any(_cell(line, at) is not None for line in lines):
                return at

    places = {c: place(c) for c in EXPORTED_TEXT_COLUMNS} | {"restaurant_name": place("restaurant_name_std", "restaurant_name", "restaurant")}
    label = file.source_file.rsplit("/", 1)[-1].removesuffix(".csv")
    return [(file.file_id, file.source_file, row, file.ingested_at, file.customer_id,
             *(label if c == "platform" and at is None else _cell(line, at) for c, at in places.items())) for row, line in enumerate(lines)]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_orders_equal_those_of_a_plain_reader(spark, data_root, size):
    folder = os.path.join(data_root, size)
    files = spark.read.parquet(f"{folder}/export_csv_files.parquet").collect()
    found = sorted(tuple(r) for r in ingest.csv_export_ingest(spark, folder).collect())
    assert found and len(found) == len(set(r[:1] + r[2:3] for r in found))
    assert found == sorted((row for file in files for row in _expected_orders(file)), key=lambda r: (r[0], r[1], r[2]))


def test_rosters_equal_those_of_a_plain_reader(spark, medium_dir):
    expected = []
    for file in spark.read.parquet(f"{medium_dir}/roster_csv_files.parquet").collect():
        header, lines = _sheet(file.content)
        places = [next((header.index(name) for name in names if name in header), None) for names in csv_exports.ROSTER_HEADERS.values()]
        expected += [(file.customer_id, row, *(_cell(line, at) for at in places)) for row, line in enumerate(lines)]
    assert sorted(map(tuple, ingest.roster_sheet_ingest(spark, medium_dir).collect()), key=lambda r: r[:2]) == sorted(expected, key=lambda r: r[:2])


def _files(spark, contents: list[str]):
    rows = [(i, f"raw/u1/file {i}.csv", dt.datetime(2024, 5, 1), 7, content) for i, content in enumerate(contents)]
    return spark.createDataFrame(rows, "file_id long, source_file string, ingested_at timestamp_ntz, customer_id long, content string")


def test_headers_quotes_and_gaps(spark):
    contents = [
        'Platform, Order Number ,restaurant_name,RESTAURANT,restaurant_name\r\n,"a ""b"", c",,Jade Wok,JADE\r\n\r\n,"two\r\nlines",,,x\r\n',
        "order_number,restaurant_name_std,restaurant_name\nNA, NA ,A\nx\n,,B,more,cells\n,,",
        "", "\n\n", "order_number", "a 5\" pipe,order_number\n6\" , 7\" \n" + '"open, never closed',
    ]
    rows = csv_exports.order_exports(_files(spark, contents)).orderBy("file_id", "export_row")
    found = [tuple(r) for r in rows.select("file_id", "export_row", "platform", "order_number", "restaurant_name").collect()]
    assert found == [
        (0, 0, "file 0", 'a "b", c', "Jade Wok"), (0, 1, "file 0", "two\r\nlines", None),
        (1, 0, "file 1", None, " NA "), (1, 1, "file 1", "x", None), (1, 2, "file 1", None, None), (1, 3, "file 1", None, None),
        (5, 0, "file 5", ' 7" ', None), (5, 1, "file 5", None, None)]


def test_random_cells_are_read_like_by_a_plain_reader(spark):
    draw, contents = random.Random(4), []
    for _ in range(300):
        width = draw.randint(2, 4)
        lines = [["".join(draw.choices('a, "\n\r.', k=draw.randint(0, 5))) for _ in range(width)] for _ in range(draw.randint(1, 4))]
        text = io.StringIO(newline="")
        csv.writer(text, lineterminator=draw.choice(["\n", "\r\n"])).writerows([["order_number", "discount", "x", "y"][:width], *lines])
        contents.append(text.getvalue())
    files = _files(spark, contents)
    expected = [row for file in files.collect() for row in _expected_orders(file)]
    assert sorted(map(tuple, csv_exports.order_exports(files).collect()), key=lambda r: (r[0], r[2])) == expected


def test_long_quoted_cells_are_no_trouble(spark):
    cell = 'say ""hi"", ' * 200_000
    row = csv_exports.order_exports(_files(spark, [f'order_number,discount\n"{cell}",5\n'])).select(F.length("order_number"), "discount").first()
    assert tuple(row) == (len(cell.replace('""', '"')), "5")


def test_a_roster_without_a_needed_column_fails_by_name(spark):
    files = spark.createDataFrame([(3, "Date,Shift Start,Shift Type\n01-01-2024,7am,morning shift")], "customer_id long, content string")
    with pytest.raises(Exception, match="no column shift_end in the file with customer_id 3; it has date, shift_start, shift_type"):
        csv_exports.roster_sheets(files).collect()


def test_written_tables_feed_the_other_jobs(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    exported = ingest.ingest_order_exports(spark, small_dir, out)
    clean = orders.clean_order_exports(spark, out)
    assert clean.count() == exported.count() > 0
    assert clean.where("ordered_time is not null").count() > clean.count() / 2
    ingest.ingest_roster_sheets(spark, small_dir, out)
    assert roster_jobs.roster_shifts(spark, out).count() > 100


def test_folders_of_files_can_be_read(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.mkdir(f"{folder}/a0")
    with open(f"{folder}/a0/deliveroo.csv", "w", encoding="utf-8") as file:
        file.write("Order Number\nDR-1\n")
    files = csv_exports.read_csv_files(spark, folder).withColumns({"file_id": F.lit(0), "customer_id": F.lit(1)})
    row = csv_exports.order_exports(files).first()
    assert (row.order_number, row.platform) == ("DR-1", "deliveroo") and row.source_file.endswith("/a0/deliveroo.csv")
