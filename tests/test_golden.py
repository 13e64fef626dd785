"""A small hand-worked example covering ties, truncation, missing sellers,
empty documents and shared names.  All values are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from tendero import schemas
from tendero.operators.costing import purchase_stats
from tendero.operators.flatten import purchase_line_rows, sales_line_rows
from tendero.plans.costs import cost_report

INVOICES = [
    ("1", dt.date(2024, 3, 1), dt.datetime(2024, 3, 1, 9, 30), ("C1",), ("V1",), D(240), "cash",
     [("CABLE", D(20), D(2), D(40)), ('MONITOR 15.6"', D(200), D(1), D(200))]),
    ("2", dt.date(2024, 3, 2), dt.datetime(2024, 3, 2, 10), ("C2",), None, D(0), None,
     [("CABLE", D(20), D(1), D(20))]),
    ("3", dt.date(2024, 3, 2), dt.datetime(2024, 3, 2, 11), ("C1",), None, D(0), None, []),
    ("7", dt.date(2024, 3, 5), dt.datetime(2024, 3, 5, 16, 45), ("C3",), (None,), D(5), "cash",
     [("PILA", D(5), D(1), D(5))]),
]
INVOICE_DDL = ("id string, date date, datetime timestamp_ntz, client struct<name:string>, "
               "seller struct<name:string>, totalPaid decimal(18,4), paymentMethod string, "
               "items array<struct<name:string,price:decimal(18,4),quantity:decimal(18,4),"
               "total:decimal(18,4)>>")

BILLS = [
    ("1", dt.date(2024, 1, 5), D(330), ("Beta",),
     ([("10", "CABLE", D(10), D(3), D(30)), ("11", 'MONITOR 15.6"', D(150), D(2), D(300))],)),
    ("2", dt.date(2024, 2, 1), D(25), ("Alfa",), ([("10", "CABLE", D("12.5"), D(2), D(25))],)),
    ("3", dt.date(2024, 2, 1), D(110), ("Beta",), ([("10", "CABLE", D(11), D(10), D(110))],)),
    ("4", dt.date(2024, 1, 20), D(101), ("Alfa",),
     ([("11", 'MONITOR 15.6"', D(101), D(1), D(101))],)),
    ("5", dt.date(2024, 3, 1), D(500), ("Gamma",), (None,)),
    ("6", dt.date(2024, 1, 10), D(7), ("Gamma",), ([("13", "PILA", D("3.5"), D(2), D(7))],)),
]
BILL_DDL = ("id string, date date, total decimal(18,4), provider struct<name:string>, "
            "purchases struct<items:array<struct<id:string,name:string,price:decimal(18,4),"
            "quantity:decimal(18,4),total:decimal(18,4)>>>")

ITEMS = [
    ("10", "CABLE", {"unit": "u", "availableQuantity": "7", "initialQuantityDate": "2023-01-02"},
     [("7", "Alfa"), ("2", "ACCESORIOS")]),
    ("11", 'MONITOR 15.6"', {"unit": "u"}, [("1", "x"), ("2", "PANTALLAS")]),
    ("12", "MOUSE", {"unit": "u", "availableQuantity": "4", "initialQuantityDate": "2023-05-01"},
     [("1", "x"), ("2", "ACCESORIOS")]),
    ("14", "CABLE", {"unit": "u", "availableQuantity": "0", "initialQuantityDate": "2023-06-01",
                     "extra": "[]"}, [("1", "x"), ("2", "REDES")]),
]
ITEM_DDL = ("id string, name string, inventory map<string,string>, "
            "customFields array<struct<id:string,value:string>>")


def test_sales_lines_golden(spark):
    lines = sales_line_rows(spark.createDataFrame(INVOICES, INVOICE_DDL))
    got = sorted(tuple(r) for r in lines.select(*schemas.SALES_EXPORT_COLUMNS).collect())
    assert got == sorted([
        (1, dt.date(2024, 3, 1), dt.datetime(2024, 3, 1, 9, 30), "CABLE", D(20), D(2), D(40),
         "C1", D(240), "cash", "V1"),
        (1, dt.date(2024, 3, 1), dt.datetime(2024, 3, 1, 9, 30), 'MONITOR 15.6"', D(200), D(1),
         D(200), "C1", D(240), "cash", "V1"),
        (2, dt.date(2024, 3, 2), dt.datetime(2024, 3, 2, 10), "CABLE", D(20), D(1), D(20), "C2",
         D(0), None, "No se ha registrado un vendedor"),
        (7, dt.date(2024, 3, 5), dt.datetime(2024, 3, 5, 16, 45), "PILA", D(5), D(1), D(5), "C3",
         D(5), "cash", None),
    ])


def test_purchase_lines_and_report_golden(spark):
    lines = purchase_line_rows(spark.createDataFrame(BILLS, BILL_DDL))
    assert lines.count() == 6
    stats = {r["nombre"]: r for r in purchase_stats(lines).collect()}
    assert stats["CABLE"]["promedio"] == 11 and stats["CABLE"]["precio_ult_compra"] == 12
    assert stats["CABLE"]["proveedor"] == "Beta"
    # 401 / 3 truncates to 133; a one-line tie between suppliers goes to the smaller name.
    assert stats['MONITOR 15.6"']["promedio"] == 133
    assert stats['MONITOR 15.6"']["proveedor"] == "Alfa"
    assert stats['MONITOR 15.6"']["precio_ult_compra"] == 101
    report = cost_report(spark.createDataFrame(ITEMS, ITEM_DDL), lines)
    got = sorted(tuple(r) for r in report.collect())
    assert got == sorted([
        ("CABLE", D(7), "ACCESORIOS", dt.date(2023, 1, 2), "Beta", dt.date(2024, 2, 1), 11, 12),
        ("CABLE", D(0), "REDES", dt.date(2023, 6, 1), "Beta", dt.date(2024, 2, 1), 11, 12),
        ('MONITOR 15.6"', None, "PANTALLAS", None, "Alfa", dt.date(2024, 1, 20), 133, 101),
    ])


def test_truncation_is_exact(spark):
    from tendero.functions.money import trunc_quotient

    df = spark.createDataFrame([(D("0.3"), D("0.1")), (D("-3.5"), D(1)), (D(5), D(0))],
                               "a decimal(18,4), b decimal(18,4)")
    got = [r[0] for r in df.select(trunc_quotient("a", "b")).collect()]
    assert got == [3, -3, None]
