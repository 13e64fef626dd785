"""Streaming jobs over the page log, each run to completion on what is available."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tendero.session import work_dir
from tendero.streaming.page_stream import (
    bad_pages,
    daily_sales_totals,
    last_costs,
    read_page_stream,
    run_page_stream,
    sales_lines_table,
)


def _run(spark: SparkSession, tables: str, name: str) -> str:
    out = work_dir(spark, name)
    run_page_stream(spark, read_page_stream(spark, tables, "api_pages*"), out)
    return out


def incremental_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Sales line table built by streaming every page of the page log."""
    return sales_lines_table(spark, _run(spark, tables, "incremental_stream"))


def stream_daily_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Daily sales totals maintained from the invoice page stream."""
    return daily_sales_totals(spark, _run(spark, tables, "stream_daily_sales"))


def stream_last_cost(spark: SparkSession, tables: str) -> DataFrame:
    """Latest purchase unit cost per product, kept current from the bill page stream."""
    return last_costs(spark, _run(spark, tables, "stream_last_cost"))


def stream_bad_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantined API responses from the page stream."""
    return bad_pages(spark, _run(spark, tables, "stream_bad_pages"))
