"""Laws of the merges, the catalog increment and the daily refresh.

The page bodies and catalog rows built here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tendero import schemas
from tendero.operators.incremental import merge_by_document, merged_lines
from tendero.plans.increments import (
    CATALOG,
    add_new_items,
    invoice_candidates,
    merge_invoices,
    run_daily_refresh,
)
from tendero.sources import landed

T0 = dt.datetime(2024, 6, 1, 3, 0)


def _winners(rows):
    best = {}
    for r in rows:
        key = (r["fetched_at"], r["src"], -1 if r["page_id"] is None else r["page_id"])
        if r["doc_id"] not in best or key > best[r["doc_id"]][0]:
            best[r["doc_id"]] = (key, r)
    return {k: v[1] for k, v in best.items()}


def _line_keys(df):
    return sorted((r["doc_id"], r["line_no"], r["nombre"], r["cantidad"], r["status"],
                   r["fetched_at"]) for r in df.collect())


def test_invoice_merge_matches_latest_versions_in_any_order(spark, data_dir, tmp_path):
    tables = f"{data_dir}/odd"
    cands = invoice_candidates(spark, tables, landed.read_pages(spark, tables)).checkpoint()
    want = []
    for doc_id, r in _winners(cands.select(
            "doc_id", "fetched_at", "src", "page_id", "status", "items").collect()).items():
        for i, line in enumerate(r["items"] or []):
            want.append((doc_id, i, line["name"], line["quantity"], r["status"],
                         r["fetched_at"]))
    once = merge_invoices(spark, cands, str(tmp_path / "once"))
    assert _line_keys(once) == sorted(want)
    # Same input again: nothing changes.
    assert _line_keys(merge_invoices(spark, cands, str(tmp_path / "once"))) == sorted(want)
    # Pages first, then the table rows: the same table.
    split = str(tmp_path / "split")
    merge_invoices(spark, cands.where(F.col("src") == 1), split)
    assert _line_keys(merge_invoices(spark, cands.where(F.col("src") == 0), split)) == sorted(want)


def test_merge_works_its_candidates_out_once(spark, tmp_path):
    worked_out = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def counted(source):
        worked_out.add(1)
        return source

    table, versions = str(tmp_path / "lines"), str(tmp_path / "versions")

    def merge(day, ids):
        rows = [(i, T0 + dt.timedelta(days=day), 0, None) for i in ids]
        docs = spark.createDataFrame(
            rows, "doc_id bigint, fetched_at timestamp_ntz, src int, page_id bigint").withColumn(
            "src", counted.asNondeterministic()("src"))
        before = worked_out.value
        merge_by_document(
            spark, table, versions, docs, [F.desc("fetched_at"), F.desc("src")],
            lambda new: new.select("doc_id", "fetched_at"),
            "doc_id bigint, fetched_at timestamp_ntz", block_size=10)
        lines = merged_lines(spark.read.parquet(table)).collect()
        return worked_out.value - before, sorted((r.doc_id, (r.fetched_at - T0).days) for r in lines)

    # A document without an id has no place in the table.
    assert merge(1, [1, 2, 30, None]) == (4, [(1, 1), (2, 1), (30, 1)])
    assert merge(2, [2, 3]) == (2, [(1, 1), (2, 2), (3, 2), (30, 1)])
    assert merge(1, [2, 3]) == (2, [(1, 1), (2, 2), (3, 2), (30, 1)])


def _item(i, name, inventory, fields, type_="product"):
    inv = "null" if inventory is None else inventory
    return (f'{{"id":{i},"name":"{name}","type":"{type_}","inventory":{inv},'
            f'"customFields":{fields}}}')


def test_catalog_increment_adds_only_new_items_once(spark, tmp_path):
    catalog = str(tmp_path / "catalog")
    spark.createDataFrame(
        [(1, "KNOWN", "product", None, None, "FAM", T0, False)], CATALOG).write.parquet(catalog)
    fams = '[{"id":"1","value":"x"},{"id":"2","value":"LUCES"}]'
    bodies = [
        (200, "[" + _item('"1"', "KNOWN RENAMED", '{"unit":"u","availableQuantity":4}', fams)
         + "," + _item('"9"', "NEW", '{"unit":"u","availableQuantity":"3",'
                       '"initialQuantityDate":"2024-01-02"}', '[{"id":"2","value":"F"}]') + "]"),
        (200, "[" + _item('"9"', "NEW LATER", '{"unit":"u"}', fams) + "]"),
        (200, '[{"id":"10","name":"CUT'),
        (500, "[" + _item('"11"', "ERROR PAGE", None, "[]") + "]"),
        (200, '{"metadata":{"total":3},"data":['
         + _item("12", "ENVELOPE", '{"unit":"u","availableQuantity":2.5}', fams, "service")
         + "]}"),
        (200, "   "),
    ]
    pages = spark.createDataFrame(
        [(i, "items", 0, 30, i == 4, T0 + dt.timedelta(minutes=i), s, b)
         for i, (s, b) in enumerate(bodies)], schemas.API_PAGES)
    assert add_new_items(spark, pages, catalog) == 2
    assert add_new_items(spark, pages, catalog) == 0
    got = {r["id"]: r for r in spark.read.schema(CATALOG).parquet(catalog).collect()}
    assert sorted(got) == [1, 9, 12]
    assert got[1]["nombre"] == "KNOWN" and not got[1]["nuevo"]
    new = got[9]
    assert (new["nombre"], str(new["stock"]), new["fecha_inicial"], new["familia"],
            new["nuevo"]) == ("NEW", "3.0000", dt.date(2024, 1, 2), None, True)
    env = got[12]
    assert (env["tipo"], str(env["stock"]), env["familia"]) == ("service", "2.5000", "LUCES")


def test_daily_refresh_twice_adds_nothing(spark, data_dir, tmp_path):
    tables = f"{data_dir}/sf0.001"
    out = str(tmp_path / "refresh")
    first = run_daily_refresh(spark, tables, out).orderBy("seq").collect()
    assert [(r["seq"], r["step"], r["status"]) for r in first] == [
        (1, "sales_lines", "ok"), (2, "purchase_lines", "ok"), (3, "product_cost_report", "ok")]
    assert first[0]["rows_after"] > 0 and first[1]["rows_after"] > 0
    second = run_daily_refresh(spark, tables, out).orderBy("seq").collect()
    assert [r["status"] for r in second] == ["ok", "ok", "ok"]
    for before, again in zip(first, second):
        assert again["rows_before"] == before["rows_after"]
    assert all(r["rows_after"] == r["rows_before"] for r in second[:2])
    assert second[2]["rows_after"] == first[2]["rows_after"]
