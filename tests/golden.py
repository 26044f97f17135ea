"""A small hand-checkable sales table (fourteen invented lines in four stores)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fieldsales.functions.parsing import calendar_columns
from fieldsales.schema import CLEAN_COLUMNS, CLEAN_SCHEMA

# store: region, salesperson code, visits, call minutes
STORES = {
    "S1": ("North", "R1", 1.0, 10.0),
    "S2": ("North", "R2", 4.0, 20.0),
    "S3": ("South", "R3", 3.0, 30.0),
    "S4": ("South", "R4", 2.0, 0.0),
}

# store, invoice, date, product, line total; the dates straddle a year end so
# every grain compares the same lines.
LINES = [
    ("S1", "I01", "2023-12-05", "A", "2000"), ("S1", "I01", "2023-12-05", "B", "1000"),
    ("S1", "I02", "2023-12-12", "A", "2000"), ("S1", "I02", "2023-12-12", "B", "1000"),
    ("S1", "I03", "2023-12-19", "A", "2000"), ("S1", "I03", "2023-12-19", "B", "1000"),
    ("S1", "I04", "2024-01-09", "A", "1500"), ("S1", "I05", "2024-01-16", "A", "1500"),
    ("S2", "I06", "2023-12-06", "C", "1000"), ("S2", "I07", "2023-12-20", "C", "1000"),
    ("S2", "I08", "2024-01-10", "C", "1001"), ("S3", "I09", "2023-12-07", "C", "2000"),
    ("S3", "I10", "2024-01-11", "C", "11"), ("S4", "I11", "2024-01-12", "C", "1000"),
]


def golden_sales(spark, lines=LINES, stores=STORES):
    rows = []
    for store, invoice, date, product, total in lines:
        region, code, visits, call = stores[store]
        rows.append({
            "store_id": store, "store_name": f"Store {store}", "salesperson_code": code,
            "salesperson_name": f"Rep {code}", "sale_date": dt.date.fromisoformat(date),
            "region": region, "regional_manager": f"Mgr {region}", "check_in_time": None,
            "check_out_time": None, "call_minutes": call, "store_latitude": 10.0,
            "store_longitude": 70.0, "visit_frequency": visits, "invoice_no": invoice,
            "product": product, "qty": 1.0, "rate": Decimal(total).quantize(Decimal("0.01")),
            "line_total": Decimal(total).quantize(Decimal("0.01")),
            "invoice_total": Decimal("0.00"), "year": None, "quarter": None, "month": None,
            "month_num": None,
        })
    df = spark.createDataFrame([tuple(r[c] for c in CLEAN_COLUMNS) for r in rows], CLEAN_SCHEMA)
    from pyspark.sql import functions as F

    return df.withColumns(calendar_columns(F.col("sale_date"))).select(*CLEAN_COLUMNS)
