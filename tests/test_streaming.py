"""The page stream: results do not depend on trigger sizes, arrival order or restarts."""

from __future__ import annotations

from pyspark.sql import functions as F

from tendero.streaming.page_stream import (
    bad_pages,
    daily_sales_totals,
    last_costs,
    purchase_lines_table,
    read_page_stream,
    run_page_stream,
    sales_lines_table,
)

READERS = (sales_lines_table, purchase_lines_table, daily_sales_totals, last_costs, bad_pages)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_readers_are_empty_before_the_first_page(spark, tmp_path):
    assert [read(spark, str(tmp_path / "new")).count() for read in READERS] == [0] * 5


def test_trigger_sizes_order_and_restart(spark, data_dir, tmp_path):
    pages = spark.read.parquet(f"{data_dir}/sf0.001/api_pages.parquet").withColumn(
        "day", F.to_date("fetched_at"))
    # The log split into one file per fetch day, so a stream sees it in many batches.
    src = str(tmp_path / "pages")
    pages.repartition("day").drop("day").write.parquet(src)
    # The same days landed newest first: earlier copies of documents arrive late.
    late = str(tmp_path / "late")
    days = sorted((r["day"] for r in pages.select("day").distinct().collect()), reverse=True)
    for day in days:
        pages.where(F.col("day") == day).drop("day").coalesce(1).write.mode("append").parquet(late)
    one, reverse = str(tmp_path / "one"), str(tmp_path / "rev")
    run_page_stream(spark, read_page_stream(spark, src, "part-*"), one)
    run_page_stream(spark, read_page_stream(spark, late, "part-*", 1), reverse)
    # Restarting on the same checkpoint finds nothing new and changes nothing.
    run_page_stream(spark, read_page_stream(spark, late, "part-*", 1), reverse)
    seen = spark.read.parquet(f"{reverse}/seen/invoices")
    assert seen.count() > seen.select("doc_id").distinct().count(), "no copy was replaced"
    for read in READERS:
        want = _rows(read(spark, one))
        assert want, read.__name__
        assert _rows(read(spark, reverse)) == want, read.__name__
