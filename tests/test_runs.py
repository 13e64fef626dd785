"""Daily runs, the first sales load, invoice versions and client segments.

All pages, documents and clients here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

from tendero import schemas
from tendero.plans.customers import MEASURES, segment_clients
from tendero.plans.history import invoice_versions
from tendero.plans.increments import load_sales_increment
from tendero.plans.runs import run_daily_loads
from tendero.sources.stored import read_line_table


def _invoice(i, date="2024-06-30", lines=1):
    return {"id": str(i), "date": date, "status": "closed", "total": 5,
            "items": [{"name": f"ITEM {n}", "quantity": 1, "total": 5} for n in range(lines)]}


def _bill(i, lines=1, kind="bill"):
    return {"id": str(i), "date": "2024-06-01", "type": kind, "status": "open", "total": 5,
            "purchases": {"items": [{"name": "X", "quantity": 1, "total": 5}] * lines}}


def _pages(spark, rows):
    """Rows of (day, resource, start, status, documents or text)."""
    full = [(n, resource, start, 30, False, dt.datetime(2024, 6, day, 3, 0, n), status,
             body if isinstance(body, str) else json.dumps(body))
            for n, (day, resource, start, status, body) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.API_PAGES)


def test_runs_load_each_document_once_and_log_requests(spark, tmp_path):
    pages = _pages(spark, [
        (1, "invoices", 0, 200, [_invoice(1, lines=2), _invoice(2, lines=0)]),
        (1, "bills", 0, 500, "error"),
        (1, "bills", 0, 200, [_bill(1), _bill(2, kind="debit")]),
        (2, "invoices", 0, 200, [_invoice(1, lines=5), _invoice(2, lines=3)]),
        (2, "bills", 0, 503, "error"),
        (3, "invoices", 0, 200, [_invoice(3)]),
        (3, "bills", 0, 200, '[{"id": "3", '),
        (4, "invoices", 0, 200, [_invoice(3, lines=4)]),
    ])
    out = str(tmp_path / "store")
    log = {(r["run_date"].day, r["resource"]): tuple(r)[2:]
           for r in run_daily_loads(spark, lambda resource: pages, out).collect()}
    assert log == {
        (1, "invoices"): (1, 1, 0, 0, 1, 2, 2, "ok"),
        (1, "bills"): (1, 2, 1, 0, 1, 1, 1, "ok"),
        (2, "invoices"): (1, 1, 0, 0, 1, 3, 5, "ok"),
        (2, "bills"): (1, 1, 1, 1, 0, 0, 1, "ok"),
        (3, "invoices"): (1, 1, 0, 0, 0, 0, 5, "failed"),
        (3, "bills"): (1, 1, 1, 1, 0, 0, 1, "failed"),
        (4, "invoices"): (1, 1, 0, 0, 1, 4, 9, "ok"),
    }
    lost = spark.read.parquet(f"{out}/unrecovered").collect()
    assert sorted(r["run_date"].day for r in lost) == [2, 3]
    again = run_daily_loads(spark, lambda resource: pages, out).collect()
    assert {r["new_lines"] for r in again} == {0}
    assert {(r["resource"], r["stored_lines"]) for r in again} == {("invoices", 9), ("bills", 1)}


def test_first_load_starts_at_a_date(spark, tmp_path):
    pages = _pages(spark, [(1, "invoices", 0, 200, [
        _invoice(1, "2024-06-01"), _invoice(2, "2024-06-12"), _invoice(3, "2024-06-02"),
        _invoice(4, "2024-06-29"), _invoice(5, "2024-06-20")])])
    table, start = str(tmp_path / "sales"), dt.date(2024, 6, 10)
    assert load_sales_increment(spark, pages, table, start=start) == 3
    ids = [r["id"] for r in read_line_table(spark, table, schemas.SALES_LINES).collect()]
    assert sorted(ids) == [2, 3, 4]
    assert load_sales_increment(spark, pages, table, start=start) == 0
    assert load_sales_increment(spark, pages, table) == 0
    nothing = str(tmp_path / "nothing")
    assert load_sales_increment(spark, pages, nothing, start=dt.date(2025, 1, 1),
                                as_of=dt.date(2025, 1, 1)) == 0
    assert read_line_table(spark, nothing, schemas.SALES_LINES).count() == 0


def test_versions_start_at_changes_only(spark):
    day = [dt.datetime(2024, 6, d) for d in range(1, 6)]
    copies = [(1, day[0], 0, None, "open", None), (1, day[0], 0, None, "open", None),
              (1, day[1], 1, 7, "open", None), (1, day[2], 1, 8, "closed", 5),
              (1, day[3], 1, 9, "open", None), (2, day[4], 0, None, None, None)]
    rows = spark.createDataFrame(
        [(*c[:5], 5, c[5]) for c in copies],
        "doc_id long, fetched_at timestamp_ntz, src int, page_id long, status string, total int, "
        "totalPaid int")
    got = [(r["doc_id"], r["version"], r["status"], r["copies"], r["valid_from"], r["valid_to"])
           for r in invoice_versions(rows).orderBy("doc_id", "version").collect()]
    assert got == [(1, 1, "open", 3, day[0], day[2]), (1, 2, "closed", 1, day[2], day[3]),
                   (1, 3, "open", 1, day[3], None), (2, 1, None, 1, day[4], None)]


def test_segments_tell_client_groups_apart(spark):
    # Three groups: equal buyers of two families, and clients who return more than they buy.
    rows = [(f"{group}-{n}", group, 10.0, 5.0, -900.0 if group == "returns" else 900.0,
             180.0, 2.0, [0.0, 1.0] if group == "phones" else [1.0, 0.0])
            for group in ("phones", "paper", "returns") for n in range(20)]
    clients = spark.createDataFrame(
        rows, "client_id string, made string, " + ", ".join(f"{m} double" for m in MEASURES)
        + ", mix array<double>")
    found = {(r["made"], r["segment"]) for r in segment_clients(clients, 3, 42).collect()}
    assert len(found) == 3 and len({segment for _, segment in found}) == 3
