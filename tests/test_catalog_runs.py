"""Cost reports and changes over full catalog reads; pages and bills are made up."""

from __future__ import annotations

import datetime as dt
import json

from tendero import schemas
from tendero.plans.catalog_runs import changes_between_runs, read_runs, run_cost_reports


def _item(i, name, price=5, stock=3):
    return {"id": i, "name": name, "status": "active",
            "price": [{"idPriceList": 1, "price": price}],
            "inventory": {"unit": "u", "availableQuantity": stock}}


def _pages(spark, rows, resource="items"):
    """Rows of (day, start, status, documents or text)."""
    full = [(n, resource, start, 30, False, dt.datetime(2024, 7, day, 3, 0, n), status,
             body if isinstance(body, str) else json.dumps(body))
            for n, (day, start, status, body) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.API_PAGES)


def test_runs_report_load_and_log_in_one_call(spark, tmp_path):
    items = _pages(spark, [
        (2, 0, 500, "error"), (2, 0, 200, [_item(1, "A"), _item(2, "B")]),
        (2, 30, 200, [_item(3, "never bought")]),
        (9, 0, 200, [_item(1, "A", stock="7")]), (9, 30, 200, '[{"id": 2, '),
        (16, 0, 200, [_item(1, "A", price=6), _item(1, "A", price=6, stock=4), _item(4, "B")]),
        (16, 30, 200, []),
    ])
    bills = _pages(spark, [(2, 0, 200, [
        {"id": "7", "date": "2024-06-01", "type": "bill", "provider": {"name": "P"},
         "purchases": {"items": [{"id": "1", "name": "A", "quantity": 2, "total": 9},
                                 {"id": "2", "name": "B", "quantity": 1, "total": 4}]}}])], "bills")
    out = str(tmp_path / "reports")
    fetch = {"items": items, "bills": bills}.__getitem__
    for _ in range(2):  # a repeated call replaces its reports
        run_cost_reports(spark, fetch, out)
    stored = spark.read.parquet(f"{out}/cost_reports")
    got = sorted((r.run_date.day, r.id, int(r.cantidad_x), r.promedio) for r in stored.collect())
    assert got == [(2, 1, 3, 4), (2, 2, 3, 4), (16, 1, 4, 4), (16, 4, 3, 4)]
    assert spark.read.csv(f"{out}/cost_reports_csv", header=True).count() == 4
    log = spark.read.parquet(f"{out}/report_runs").where("run_date = '2024-07-09'").collect()
    assert [(r.requests, r.unrecovered, r["items"], r.status) for r in log] == [
        (2, 1, 0, "no report")] * 2
    assert spark.read.parquet(f"{out}/unrecovered_items").count() == 2

    catalogs, _ = read_runs(items)
    changes = sorted((r.run_date.day, r.id, r.change)
                     for r in changes_between_runs(catalogs).collect())
    assert changes == [(16, 1, "changed"), (16, 2, "removed"), (16, 3, "removed"),
                       (16, 4, "added")]
