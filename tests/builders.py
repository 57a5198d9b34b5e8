"""Small invented inputs built inside tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from orderlens.sources.tables import (
    EXPORTED_TEXT_COLUMNS, MENU_SAMPLES_SCHEMA, ORDER_EXPORTS_SCHEMA, ROSTER_SHEETS_SCHEMA)


def exports(spark, rows: list[dict]):
    """Raw export rows; unspecified columns are null, bookkeeping columns are filled in order."""
    out = []
    for i, r in enumerate(rows):
        base = {"source_file": r.get("source_file", "exports/u1/a0/2024-03/deliveroo.csv"), "export_row": i,
                "ingested_at": dt.datetime(2024, 4, 1, 0, 0) + dt.timedelta(minutes=i), "customer_id": 1}
        base.update({c: None for c in EXPORTED_TEXT_COLUMNS})
        base.update(r)
        out.append(tuple(base[f.name] for f in ORDER_EXPORTS_SCHEMA.fields))
    return spark.createDataFrame(out, ORDER_EXPORTS_SCHEMA)


def roster(spark, rows: list[dict]):
    out = []
    for i, r in enumerate(rows):
        base = {f.name: None for f in ROSTER_SHEETS_SCHEMA.fields}
        base.update({"customer_id": 1, "sheet_row": i})
        base.update(r)
        out.append(tuple(base[f.name] for f in ROSTER_SHEETS_SCHEMA.fields))
    return spark.createDataFrame(out, ROSTER_SHEETS_SCHEMA)


def menu(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, MENU_SAMPLES_SCHEMA)


# Six invented orders on 1 to 3 March 2024 (1 March is a Friday), with damaged times.
SIX_ORDERS = [
    {"restaurant_name": "A", "platform": "Deliveroo", "ordered_time": "01/03/2024 18;00",
     "delivered_time": "01/03/2024 18:20", "delivery_fee": "1", "service_fee": "1", "total_paid": "20"},
    {"restaurant_name": "A", "platform": "Deliveroo", "ordered_time": "01/03/202422:30",
     "delivered_time": "01/03/2024 23.10", "delivery_fee": None, "service_fee": "1.5", "total_paid": "30"},
    {"restaurant_name": "B", "platform": "Deliveroo", "ordered_time": "02/03/2024 12：00",
     "delivered_time": "02/03/2024 12:30", "delivery_fee": "0", "service_fee": "0", "total_paid": "10"},
    {"restaurant_name": "A", "platform": "Deliveroo", "ordered_time": "02/03/2024 19:00",
     "delivered_time": "03/03/2024 19:00", "delivery_fee": "2", "service_fee": "2", "total_paid": "40"},
    {"restaurant_name": "B", "platform": "Deliveroo", "ordered_time": "03/03/2024 23:59",
     "delivered_time": "03/03/2024 00:20", "delivery_fee": None, "service_fee": None, "total_paid": "x"},
    {"restaurant_name": None, "platform": "Deliveroo", "ordered_time": "n/a",
     "delivered_time": None, "delivery_fee": "1", "service_fee": "0", "total_paid": "0"},
]
