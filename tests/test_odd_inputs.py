"""Inputs that the landed tables rarely hold; all rows are made up for these tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tendero import schemas
from tendero.operators.incremental import merge_by_document, merged_lines
from tendero.plans import streams
from tendero.plans.quality import _content_hash
from tendero.sources.pages import classify_pages
from tendero.sources.stored import export_csv, import_csv, read_line_table


def test_csv_keeps_empty_strings_apart_from_nulls(spark, tmp_path):
    values = ["", None, " padded ", 'a "quoted" word', "two\nlines", "a,b"]
    df = spark.createDataFrame(list(enumerate(values)), "n int, text string")
    export_csv(df, str(tmp_path / "csv"), ["n", "text"])
    back = import_csv(spark, str(tmp_path / "csv"), "n int, text string")
    assert [r["text"] for r in back.orderBy("n").collect()] == values


def test_text_behind_a_json_value_is_malformed(spark):
    bodies = {1: '[{"id":1}]', 2: '[{"id":1}] junk', 3: '[{"id":1}],[{"id":2}]', 4: "[]",
              5: "null", 6: '{"metadata":{"total":3},"data":[{"id":"7"}]}', 7: '[{"id":1'}
    pages = spark.createDataFrame(
        [(k, "invoices", 0, 30, False, dt.datetime(2024, 6, 1), 200, b)
         for k, b in bodies.items()], schemas.API_PAGES)
    got = {r["page_id"]: r["reason"] for r in classify_pages(pages).collect()}
    assert got == {1: None, 2: "malformed", 3: "malformed", 4: None, 5: "not_documents", 6: None,
                   7: "malformed"}


def test_null_and_empty_arrays_are_two_versions(spark):
    df = spark.createDataFrame([("1", None), ("1", []), ("1", None)],
                               "id string, items array<string>")
    assert df.select(_content_hash(df)).distinct().count() == 2


def test_merge_drops_the_lines_of_an_emptied_block(spark, tmp_path):
    order = [F.col("fetched_at").desc(), F.col("src").desc(), F.col("page_id").desc()]
    schema = ("doc_id long, fetched_at timestamp_ntz, src int, page_id long, items array<string>")

    def lines(docs):
        return docs.select("doc_id", F.explode("items").alias("name"))

    def merge(day, items):
        rows = [(5, dt.datetime(2024, 6, day), 1, day, items)]
        merge_by_document(spark, f"{tmp_path}/lines", f"{tmp_path}/versions",
                          spark.createDataFrame(rows, schema), order, lines,
                          "doc_id long, name string")
        stored = read_line_table(spark, f"{tmp_path}/lines", "doc_id long, name string")
        return [r["name"] for r in merged_lines(stored).collect()]

    assert merge(1, ["cable"]) == ["cable"]
    assert merge(2, []) == []
    assert merge(3, ["plug"]) == ["plug"]


def test_streams_read_a_log_kept_as_a_folder(spark, data_dir, tmp_path):
    pages = spark.read.parquet(f"{data_dir}/sf0.001/api_pages.parquet")
    pages.repartition(3).write.parquet(f"{tmp_path}/api_pages.parquet")
    want = streams.incremental_stream(spark, f"{data_dir}/sf0.001").count()
    assert want and streams.incremental_stream(spark, str(tmp_path)).count() == want
