"""The paged API source, pointed at page files instead of a server.

The page bodies are made up for the test; a missing file stands in for a
failed request and a blank file for an empty response.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tendero.plans.requests import answered_requests, follow_sales, needed_documents
from tendero.sources.api import ApiPageStreamReader, read_api_pages
from tendero.sources.pages import classify_pages, page_documents


def test_pages_are_read_in_parallel_with_retries(spark, tmp_path):
    pages = tmp_path / "pages"
    pages.mkdir()
    docs = [{"id": str(i), "name": f"ITEM {i}", "type": "product"} for i in range(1, 71)]
    for start in (0, 30, 60):
        (pages / f"items-{start}.json").write_text(json.dumps(docs[start:start + 30]))
    (pages / "items-probe.json").write_text(json.dumps({"metadata": {"total": 95}, "data": []}))
    # Offset 90 has no file: every attempt fails and is kept.
    template = f"file://{pages}/{{resource}}-{{start}}.json"
    rows = read_api_pages(spark, url_template=template, resource="items",
                          probe_template=f"file://{pages}/{{resource}}-probe.json",
                          pages_per_partition=2, retries=1, wait=0.01, first_page_id=1000)
    assert rows.rdd.getNumPartitions() == 2
    got = {(r["start"], r["page_id"]): r for r in rows.collect()}
    assert sorted(got) == [(0, 1000), (30, 1002), (60, 1004), (90, 1006), (90, 1007)]
    assert got[(90, 1006)]["http_status"] == 0 and got[(90, 1006)]["body"] is None
    items = page_documents(classify_pages(rows), "items")
    assert sorted(r["doc_id"] for r in items.collect()) == list(range(1, 71))


def _documents(ids, **fields):
    return json.dumps([{"id": str(i), "date": "2024-05-02", **fields} for i in ids])


def test_filters_of_a_query_reach_the_requests(spark, tmp_path):
    # Only filtered requests have a file: any other would fail the read.
    asked = {"invoices": "&date_afterOrNow=2024-05-01",
             "bills": "&date_afterOrNow=2024-05-01&type=bill"}
    for resource, filters in asked.items():
        kind = {"type": "bill"} if resource == "bills" else {}
        (tmp_path / f"{resource}{filters}-probe").write_text('{"metadata":{"total":35}}')
        (tmp_path / f"{resource}{filters}-0").write_text(_documents(range(30), **kind))
        (tmp_path / f"{resource}{filters}-30").write_text(_documents(range(40, 45), **kind))
    url = f"file://{tmp_path}/{{resource}}{{filters}}-"
    read = needed_documents(spark, dt.date(2024, 5, 1), url_template=url + "{start}",
                            probe_template=url + "probe", retries=0)
    got = sorted(tuple(r) for r in answered_requests(read).collect())
    assert got == [(r, s, n, a, b) for r in ("bills", "invoices")
                   for s, n, a, b in ((0, 30, 0, 29), (30, 5, 40, 44))]
    with pytest.raises(Exception, match="count probe failed"):
        needed_documents(spark, dt.date(2024, 5, 3), url_template=url + "{start}",
                         probe_template=url + "probe", retries=0).collect()


def test_a_stream_goes_on_behind_the_last_record(spark, tmp_path):
    source, out = tmp_path / "source", str(tmp_path / "out")
    source.mkdir()
    items = [{"name": "X", "quantity": 1, "total": 5}] * 2

    def hold(total, *pages):
        (source / "probe").write_text(json.dumps({"metadata": {"total": total}}))
        for start, limit in pages:
            (source / f"{start}-{limit}").write_text(
                _documents(range(start * 3, (start + limit) * 3, 3), items=items))

    def follow():
        follow_sales(spark, out, url_template=f"file://{source}/{{start}}-{{limit}}",
                     probe_template=f"file://{source}/probe", retries=1, wait=0.01)
        lines = spark.read.parquet(f"{out}/sales_lines").groupBy("doc_id").agg(
            F.count("*").alias("n")).collect()
        assert {r.n for r in lines} == {2}
        return sorted(r.doc_id for r in lines)

    hold(40, (0, 30), (30, 10))
    assert follow() == list(range(0, 120, 3))
    assert follow() == list(range(0, 120, 3))
    hold(75, (40, 30))  # the page from record 70 on can't be had yet
    with pytest.raises(Exception, match="no answer for invoices from record 70"):
        follow()
    hold(80, (70, 5), (75, 5))
    assert follow() == list(range(0, 225, 3))  # what had failed
    assert follow() == list(range(0, 240, 3))


def test_number_of_tasks_does_not_grow_with_the_collection():
    reader = ApiPageStreamReader({"url_template": "", "resource": "invoices", "total": 7_000_001,
                                  "pages_per_partition": 20})
    parts = reader.partitions({"record": 5}, reader.latestOffset())
    assert len(parts) <= 200
    assert [p.first for p in parts] == [5, *[p.end for p in parts[:-1]]]
    assert parts[-1].end == 7_000_001
    assert len(reader.ranges(0, 1800)) == 3
