"""Bounds of an incremental load and the paged view of a collection.

Loads resume after the largest stored document id and stop at the last id
dated inside a lookback window.  Ids are compared as integers; dates as dates.
All bounds are one-row aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.operators.copies import latest_copy
from tendero.operators.ordering import value_positions
from tendero.plans.documents import DOCUMENT_VIEWS_SQL, loaded_bills, loaded_invoices
from tendero.sources import landed

RUN_DATE = dt.date(2024, 6, 1)
LOOKBACK_DAYS = 3


def _invoice_ids(spark: SparkSession, tables: str) -> DataFrame:
    inv = landed.read_invoices(spark, tables)
    return inv.select(landed.integer_id("id").alias("id"), "date", "status", "fetched_at")


def lookback_bound(spark: SparkSession, tables: str, as_of: dt.date = RUN_DATE,
                   lookback: int = LOOKBACK_DAYS) -> DataFrame:
    """End bound: the largest invoice id dated on or after ``as_of - lookback``."""
    start = F.date_sub(F.lit(as_of), lookback)
    inv = _invoice_ids(spark, tables)
    end = inv.where(F.col("date") >= start).agg(F.max("id").alias("end_id"))
    return end.select(F.lit(as_of).alias("as_of"), start.alias("window_start"),
                      F.date_format(start, "yyyy-MM-dd").alias("window_text"), "end_id")


def first_id_since(spark: SparkSession, tables: str,
                   start: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """First sales load: the smallest invoice id dated on or after ``start``."""
    inv = _invoice_ids(spark, tables)
    first = inv.where(F.col("date") >= F.lit(start)).agg(F.min("id").alias("first_id"))
    return first.select(F.lit(start).alias("start"), "first_id")


def increment_slice(spark: SparkSession, tables: str,
                    mark_before: dt.date = dt.date(2024, 5, 1),
                    end_from: dt.date = dt.date(2024, 5, 28)) -> DataFrame:
    """Invoices with mark < id <= end, with their current date and status and copy count.

    mark is the largest id dated before ``mark_before`` and end the largest id
    dated on or after ``end_from``.  Both come from one one-row aggregate and
    are applied as literal bounds, which the Parquet scan can use.
    """
    inv = _invoice_ids(spark, tables)
    bounds = inv.agg(
        F.max(F.when(F.col("date") < F.lit(mark_before), F.col("id"))).alias("mark"),
        F.max(F.when(F.col("date") >= F.lit(end_from), F.col("id"))).alias("end_id")).collect()[0]
    if bounds["mark"] is None or bounds["end_id"] is None:
        inside = inv.limit(0)
    else:
        inside = inv.where((F.col("id") > bounds["mark"]) & (F.col("id") <= bounds["end_id"]))
    per_id = inside.groupBy("id").agg(
        F.max_by(F.struct("date", "status"), "fetched_at").alias("cur"),
        F.count("*").cast("int").alias("copies"))
    return per_id.select("id", F.col("cur.date").alias("date"),
                         F.col("cur.status").alias("status"), "copies")


def resume_mark(spark: SparkSession, tables: str) -> DataFrame:
    """Largest stored doc_id in each line table (null before a first load)."""
    # A stored document has a line 0: no line needs to be unpacked to see that.
    sales = loaded_invoices(spark, tables).where(F.size("items") > 0).agg(
        F.max("doc_id").alias("mark"))
    purchases = loaded_bills(spark, tables).where(F.size("purchases.items") > 0).agg(
        F.max("doc_id").alias("mark"))
    return sales.select(F.lit("sales_lines").alias("table_name"), "mark").unionByName(
        purchases.select(F.lit("purchase_lines").alias("table_name"), "mark"))


def ordered_page(spark: SparkSession, tables: str, offset: int = 120,
                 limit: int = 30) -> DataFrame:
    """One page of invoices: distinct ids in ascending order, positions offset..offset+limit-1.

    Positions come from a distributed rank (range partitions plus offsets), so
    reading a page deep into a large collection does not sort it in one task.
    """
    current = latest_copy(landed.read_invoices(spark, tables)).select(
        F.col("doc_id").alias("id"), "date", "status")
    pos = value_positions(current.select("id"), [], "id").select(
        "id", F.col("below").alias("pos"))
    page = pos.where((F.col("pos") >= offset) & (F.col("pos") < offset + limit))
    return page.join(current, "id", "inner").select(
        F.col("pos").cast("bigint"), "id", "date", "status")


# Reference SQL (DuckDB) for the bounds above.
LOOKBACK_BOUND_SQL = """
SELECT DATE '2024-06-01' AS as_of, DATE '2024-05-29' AS window_start,
       '2024-05-29' AS window_text, max(CAST(id AS BIGINT)) AS end_id
FROM invoices WHERE date >= DATE '2024-05-29'
"""

FIRST_ID_SINCE_SQL = """
SELECT DATE '2024-01-01' AS start, min(CAST(id AS BIGINT)) AS first_id
FROM invoices WHERE date >= DATE '2024-01-01'
"""

INCREMENT_SLICE_SQL = """
WITH i AS (SELECT CAST(id AS BIGINT) AS id, date, status, fetched_at FROM invoices),
b AS (SELECT max(id) FILTER (WHERE date < DATE '2024-05-01') AS mark,
             max(id) FILTER (WHERE date >= DATE '2024-05-28') AS end_id FROM i)
SELECT i.id, arg_max(i.date, i.fetched_at) AS date, arg_max(i.status, i.fetched_at) AS status,
       CAST(count(*) AS INTEGER) AS copies
FROM i, b WHERE i.id > b.mark AND i.id <= b.end_id GROUP BY i.id
"""

ORDERED_PAGE_SQL = f"""
WITH {DOCUMENT_VIEWS_SQL},
p AS (SELECT row_number() OVER (ORDER BY doc_id) - 1 AS pos, doc_id AS id, date, status
      FROM cur_inv)
SELECT CAST(pos AS BIGINT) AS pos, id, date, status FROM p WHERE pos >= 120 AND pos < 150
"""

RESUME_MARK_SQL = f"""
WITH {DOCUMENT_VIEWS_SQL}
SELECT 'sales_lines' AS table_name,
       max(doc_id) FILTER (WHERE len(items) > 0) AS mark FROM first_inv
UNION ALL
SELECT 'purchase_lines', max(doc_id) FROM purchase_lines
"""
