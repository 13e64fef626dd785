"""Page classification and the laws of the incremental loads.

The page bodies below are made up for the test: error objects, cut-off JSON
and ids of the wrong kind stand in for what a flaky API returns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tendero import schemas
from tendero.plans.increments import load_purchase_increment
from tendero.sources.pages import classify_pages, page_documents, quarantined
from tendero.sources.stored import read_line_table

T0 = dt.datetime(2024, 6, 1, 3, 0)


def _pages(spark, rows):
    full = [(i, r[0], r[1], 30, r[2], T0 + dt.timedelta(minutes=i), r[3], r[4])
            for i, r in enumerate(rows)]
    return spark.createDataFrame(full, schemas.API_PAGES)


def test_reasons(spark):
    pages = _pages(spark, [
        ("bills", 0, False, 500, '{"code":500,"message":"x"}'),
        ("bills", 0, False, 200, "  "),
        ("bills", 0, False, 200, '[{"id":"1","date":"2024-06-01"'),
        ("bills", 0, False, 200, '{"code":1}'),
        ("bills", 0, False, 200, '[{"id":"a"}]'),
        ("bills", 0, False, 200, "[]"),
        ("bills", 0, True, 200, '{"metadata":{"total":2},"data":[{"id":5,"type":"bill"}]}'),
    ])
    got = [r["reason"] for r in classify_pages(pages).orderBy("page_id").collect()]
    # Text behind a value that looks complete would hide documents.
    joined = _pages(spark, [("bills", 0, False, 200, body) for body in (
        '[{"id":1}]]', '[{"id":1}]] junk', '[{"id":1}]],[{"id":2}]', '[{"id":1}],[{"id":2}]',
        '[{"id":1}] x', '[{"id":1}],', ' [{"id":1}]\n')])
    reasons = [r["reason"] for r in classify_pages(joined).orderBy("page_id").collect()]
    assert reasons == ["malformed"] * 6 + [None]
    assert got == ["http_error", "blank", "malformed", "not_documents", "no_ids", None, None]
    q = {r["page_id"]: r["recovered"] for r in quarantined(classify_pages(pages)).collect()}
    assert q[2] is True


def test_page_documents_typed(spark):
    pages = _pages(spark, [(
        "invoices", 0, False, 200,
        '[{"id":12,"date":"2024-05-29","datetime":"2024-05-29 11:02:06","total":41600,'
        '"items":[{"name":"A","quantity":2,"total":10.5}]}]')])
    doc = page_documents(classify_pages(pages), "invoices").collect()[0]
    assert doc["doc_id"] == 12 and doc["date"] == dt.date(2024, 5, 29)
    assert doc["datetime"] == dt.datetime(2024, 5, 29, 11, 2, 6)
    assert doc["seller"] is None and str(doc["items"][0]["total"]) == "10.5000"


def test_purchase_increment_rerun_and_page_size(spark, tmp_path):
    body1 = ('[{"id":"1","date":"2024-06-01","type":"bill","total":5,"provider":{"name":"P"},'
             '"purchases":{"items":[{"id":"9","name":"X","quantity":1,"total":5}]}}]')
    body2 = ('[{"id":"2","date":"2024-05-01","type":"bill","total":6,"provider":null,'
             '"purchases":{"items":[{"id":"9","name":"X","quantity":2,"total":6},'
             '{"id":"8","name":"Y","quantity":1,"total":0}]}}]')
    both = body1[:-1] + "," + body2[1:]
    split = _pages(spark, [("bills", 0, True, 200, body1), ("bills", 30, True, 200, body2)])
    merged = _pages(spark, [("bills", 0, True, 200, both)])
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    assert load_purchase_increment(spark, split, a) == 3
    assert load_purchase_increment(spark, split, a) == 0
    load_purchase_increment(spark, merged, b)
    rows = lambda p: sorted(tuple(r) for r in read_line_table(spark, p, schemas.PURCHASE_LINES)
                            .collect())
    assert rows(a) == rows(b)
    assert read_line_table(spark, a, schemas.PURCHASE_LINES).where(F.col("doc_id") == 2).where(
        F.col("proveedor").isNull()).count() == 2
