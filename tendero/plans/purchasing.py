"""Purchasing reports over the current state of the bills.

Bought lines are the product lines (``purchases.items``) of current bills of
type exactly 'bill' whose status is not 'void'.  Unit costs are exact
truncated quotients unless a report asks for a ratio.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tendero.functions.labels import month_of
from tendero.functions.money import quotient, trunc_quotient
from tendero.plans.documents import (
    DOCUMENT_VIEWS_SQL,
    array_count,
    array_total,
    current_bills,
    trunc_quotient_sql,
)
from tendero.plans.margins import bought_line_rows
from tendero.plans.sales import sold_line_rows
from tendero.schemas import MONEY

REPORT_DATE = dt.date(2024, 6, 1)


def _costed_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Bought lines usable for unit costs: named, quantity above 0, total present."""
    return bought_line_rows(spark, tables).where(
        F.col("name").isNotNull() & (F.col("quantity") > 0) & F.col("total").isNotNull())


def payables_by_supplier(spark: SparkSession, tables: str,
                         as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Per provider id: open bills, amount owed, overdue part and oldest due date."""
    bills = current_bills(spark, tables).where(
        (F.col("type") == "bill") & (F.col("status") == "open") & F.col("provider").isNotNull())
    b = bills.select(F.col("provider.id").alias("provider_id"),
                     F.col("provider.name").alias("pname"), "date", "doc_id", "dueDate", "total")
    overdue = F.when(F.col("dueDate") < F.lit(as_of), F.col("total")).otherwise(F.lit(0))
    return b.groupBy("provider_id").agg(
        F.max_by("pname", F.struct("date", "doc_id")).alias("proveedor"),
        F.count("*").alias("open_bills"),
        F.sum("total").cast(MONEY).alias("amount"),
        F.sum(overdue).cast(MONEY).alias("overdue"),
        F.min("dueDate").alias("oldest_due"),
    )


def supplier_monthly_spend(spark: SparkSession, tables: str) -> DataFrame:
    """Per (month, supplier name): bills, spend, product spend and expense spend."""
    bills = current_bills(spark, tables).where(
        (F.col("type") == "bill") & (F.col("status") != "void"))
    b = bills.select(
        month_of("date").alias("month"), F.col("provider.name").alias("proveedor"), "total",
        array_total("purchases.items", "total").alias("items_t"),
        array_total("purchases.categories", "total").alias("cats_t"))
    return b.groupBy("month", "proveedor").agg(
        F.count("*").alias("bills"),
        F.sum("total").cast(MONEY).alias("spend"),
        F.sum("items_t").cast(MONEY).alias("item_spend"),
        F.sum("cats_t").cast(MONEY).alias("expense_spend"),
    )


def purchase_price_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Each change of a product's daily unit cost from its previous purchase date."""
    daily = _costed_lines(spark, tables).groupBy(F.col("name").alias("nombre"), "date").agg(
        F.sum("total").alias("t"), F.sum("quantity").alias("q"))
    daily = daily.select("nombre", F.col("date").alias("fecha"),
                         trunc_quotient("t", "q").alias("unit_cost"))
    # One row per (name, date): a window over a name holds at most its purchase days.
    w = Window.partitionBy("nombre").orderBy("fecha")
    prev = daily.select("*", F.lag("fecha").over(w).alias("prev_fecha"),
                        F.lag("unit_cost").over(w).alias("prev_unit_cost"))
    changed = prev.where(F.col("prev_fecha").isNotNull()
                         & (F.col("unit_cost") != F.col("prev_unit_cost")))
    return changed.select("nombre", "fecha", "unit_cost", "prev_fecha", "prev_unit_cost",
                          quotient(F.col("unit_cost") - F.col("prev_unit_cost"),
                                   F.col("prev_unit_cost")).alias("change_pct"))


def cheapest_supplier(spark: SparkSession, tables: str,
                      start: dt.date = dt.date(2023, 12, 4),
                      end: dt.date = dt.date(2024, 5, 31)) -> DataFrame:
    """Per product name: the supplier with the lowest unit cost between start and end."""
    lines = _costed_lines(spark, tables).where(
        F.col("date").between(F.lit(start), F.lit(end)) & F.col("provider.name").isNotNull())
    per_supplier = lines.groupBy(F.col("name").alias("nombre"),
                                 F.col("provider.name").alias("proveedor")).agg(
        F.sum("total").alias("t"), F.sum("quantity").alias("q"))
    per_supplier = per_supplier.withColumn("unit_cost", trunc_quotient("t", "q"))
    best = F.min(F.struct("unit_cost", "proveedor"))
    return per_supplier.groupBy("nombre").agg(
        best.getField("proveedor").alias("proveedor"),
        best.getField("unit_cost").alias("unit_cost"),
        F.count("*").alias("suppliers"),
        (F.max("unit_cost") - F.min("unit_cost")).alias("spread"),
    )


def approx_unit_cost_quantiles(spark: SparkSession, tables: str,
                               accuracy: int = 10000) -> DataFrame:
    """Per product name: line count and approximate median and 90th percentile unit cost.

    ``percentile_approx`` keeps a mergeable quantile summary per name, built
    map-side, so a name with a huge share of lines costs one small summary per
    task.  Its rank error is at most 1 / ``accuracy``.
    """
    lines = _costed_lines(spark, tables).select(
        F.col("name").alias("nombre"), quotient("total", "quantity").alias("unit"))
    q = F.percentile_approx("unit", [0.5, 0.9], accuracy)
    return lines.groupBy("nombre").agg(F.count("*").alias("n"), q.alias("q")).select(
        "nombre", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def bill_source_filter(spark: SparkSession, tables: str,
                       since: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Current bills of type 'bill' dated on or after ``since``."""
    bills = current_bills(spark, tables).where(
        (F.col("type") == "bill") & (F.col("date") >= F.lit(since)))
    return bills.select(
        F.col("doc_id").alias("id"), "date", "status", "total",
        F.col("provider.name").alias("proveedor"),
        F.array_size("purchases.items").cast("int").alias("items"))


def bills_without_items(spark: SparkSession, tables: str) -> DataFrame:
    """Current 'bill' bills with no product lines at all (purchases or items null)."""
    bills = current_bills(spark, tables).where(
        (F.col("type") == "bill")
        & (F.col("purchases").isNull() | F.col("purchases.items").isNull()))
    return bills.select(
        F.col("doc_id").alias("id"), "date", F.col("provider.name").alias("proveedor"), "total",
        array_count("purchases.categories").cast("int").alias("categories"),
        array_total("purchases.categories", "total").cast(MONEY).alias("category_total"))


def _replay_step(acc: F.Column, day: F.Column) -> F.Column:
    """One day of the moving weighted average: that day's purchases, then its sales."""
    q, t = day.getField("bq"), day.getField("bt")
    stock, avg = acc.getField("stock"), acc.getField("avg_cost")
    bought = q > 0
    new_avg = F.when(bought, F.when(avg.isNull() | (stock <= 0), t / q)
                     .otherwise((stock * avg + t) / (stock + q))).otherwise(avg)
    new_stock = F.when(bought, stock + q).otherwise(stock) - day.getField("sq")
    return F.struct(new_stock.alias("stock"), new_avg.alias("avg_cost"))


def perpetual_average_cost(spark: SparkSession, tables: str) -> DataFrame:
    """Per bought name: stock and moving average cost from replaying purchases and sales.

    Lines are first reduced to one event per (name, date), so a name's replay
    holds at most one entry per calendar day however many lines it has.  The
    replay is Spark's ``aggregate`` over the name's date-sorted days, so it
    stays in the JVM.
    """
    zero = F.lit(0).cast(MONEY)
    bought = _costed_lines(spark, tables).select(
        F.col("name").alias("nombre"), F.col("date").alias("fecha"),
        F.col("quantity").alias("bq"), F.col("total").alias("bt"), zero.alias("sq"))
    sold = sold_line_rows(spark, tables).where(
        F.col("name").isNotNull() & F.col("quantity").isNotNull()).select(
        F.col("name").alias("nombre"), F.col("date").alias("fecha"),
        zero.alias("bq"), zero.alias("bt"), F.col("quantity").alias("sq"))
    # Exact decimal sums per day, converted to double for the replay.
    daily = bought.unionByName(sold).groupBy("nombre", "fecha").agg(
        *[F.sum(c).cast("double").alias(c) for c in ("bq", "bt", "sq")])
    per_name = daily.groupBy("nombre").agg(
        F.array_sort(F.collect_list(F.struct("fecha", "bq", "bt", "sq"))).alias("days"),
        F.max("bq").alias("mq"), F.max("fecha").alias("last_date"))
    start = F.struct(F.lit(0.0).alias("stock"), F.lit(None).cast("double").alias("avg_cost"))
    final = F.aggregate("days", start, _replay_step)
    return per_name.where(F.col("mq") > 0).select(
        "nombre", final.getField("stock").alias("stock"),
        final.getField("avg_cost").alias("avg_cost"), "last_date")


# Reference SQL (DuckDB) for the reports above.
PAYABLES_BY_SUPPLIER_SQL = f"""
WITH {DOCUMENT_VIEWS_SQL},
o AS (SELECT * FROM cur_bill WHERE type = 'bill' AND status = 'open' AND provider IS NOT NULL)
SELECT provider.id AS provider_id, arg_max(provider.name, (date, doc_id), 1)[1] AS proveedor,
       count(*) AS open_bills, CAST(sum(total) AS DECIMAL(18,4)) AS amount,
       CAST(sum(CASE WHEN dueDate < DATE '2024-06-01' THEN total ELSE 0 END)
            AS DECIMAL(18,4)) AS overdue,
       min(dueDate) AS oldest_due
FROM o GROUP BY provider.id
"""

SUPPLIER_MONTHLY_SPEND_SQL = f"""
WITH {DOCUMENT_VIEWS_SQL}
SELECT strftime(date, '%Y-%m') AS month, provider.name AS proveedor, count(*) AS bills,
       CAST(sum(total) AS DECIMAL(18,4)) AS spend,
       CAST(sum(coalesce(list_sum([coalesce(x.total, 0) for x in purchases.items]), 0))
            AS DECIMAL(18,4)) AS item_spend,
       CAST(sum(coalesce(list_sum([coalesce(x.total, 0) for x in purchases.categories]), 0))
            AS DECIMAL(18,4)) AS expense_spend
FROM cur_bill WHERE type = 'bill' AND status <> 'void' GROUP BY ALL
"""

_COSTED_SQL = """
costed AS (SELECT doc_id, line_no, date, provider, l.name AS name, l.quantity AS q,
                  l.total AS t FROM bought_lines
           WHERE l.name IS NOT NULL AND l.quantity > 0 AND l.total IS NOT NULL)
"""

PURCHASE_PRICE_CHANGES_SQL = f"""
WITH {DOCUMENT_VIEWS_SQL}, {_COSTED_SQL},
d AS (SELECT name AS nombre, date AS fecha,
             CAST({trunc_quotient_sql("sum(t)", "sum(q)")} AS BIGINT) AS unit_cost
      FROM costed GROUP BY ALL),
p AS (SELECT *, lag(fecha) OVER (PARTITION BY nombre ORDER BY fecha) AS prev_fecha,
             lag(unit_cost) OVER (PARTITION BY nombre ORDER BY fecha) AS prev_unit_cost FROM d)
SELECT nombre, fecha, unit_cost, prev_fecha, prev_unit_cost,
       CAST(unit_cost - prev_unit_cost AS DOUBLE) / NULLIF(prev_unit_cost, 0) AS change_pct
FROM p WHERE prev_fecha IS NOT NULL AND unit_cost <> prev_unit_cost
"""

CHEAPEST_SUPPLIER_SQL = f"""
WITH {DOCUMENT_VIEWS_SQL}, {_COSTED_SQL},
s AS (SELECT name AS nombre, provider.name AS proveedor,
             CAST({trunc_quotient_sql("sum(t)", "sum(q)")} AS BIGINT) AS unit_cost
      FROM costed WHERE date BETWEEN DATE '2023-12-04' AND DATE '2024-05-31'
        AND provider.name IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY nombre ORDER BY unit_cost, proveedor) AS rk,
             count(*) OVER (PARTITION BY nombre) AS suppliers,
             max(unit_cost) OVER (PARTITION BY nombre) - min(unit_cost) OVER (PARTITION BY nombre)
               AS spread FROM s)
SELECT nombre, proveedor, unit_cost, suppliers, spread FROM r WHERE rk = 1
"""

BILL_SOURCE_FILTER_SQL = f"""
WITH {DOCUMENT_VIEWS_SQL}
SELECT doc_id AS id, date, status, total, provider.name AS proveedor,
       CAST(len(purchases.items) AS INTEGER) AS items
FROM cur_bill WHERE type = 'bill' AND date >= DATE '2024-01-01'
"""

BILLS_WITHOUT_ITEMS_SQL = f"""
WITH {DOCUMENT_VIEWS_SQL}
SELECT doc_id AS id, date, provider.name AS proveedor, total,
       CAST(coalesce(len(purchases.categories), 0) AS INTEGER) AS categories,
       CAST(coalesce(list_sum([coalesce(x.total, 0) for x in purchases.categories]), 0)
            AS DECIMAL(18,4)) AS category_total
FROM cur_bill WHERE type = 'bill' AND (purchases IS NULL OR purchases.items IS NULL)
"""

# The replay as a recursive query: day k of a name follows from day k - 1.
PERPETUAL_AVERAGE_COST_SQL = f"""
WITH RECURSIVE {DOCUMENT_VIEWS_SQL},
ev AS (
  SELECT l.name AS nombre, date AS fecha, l.quantity AS bq, l.total AS bt,
         CAST(0 AS DECIMAL(18,4)) AS sq
  FROM bought_lines WHERE l.name IS NOT NULL AND l.quantity > 0 AND l.total IS NOT NULL
  UNION ALL
  SELECT l.name, date, CAST(0 AS DECIMAL(18,4)), CAST(0 AS DECIMAL(18,4)), l.quantity
  FROM sold_lines
  WHERE l.name IS NOT NULL AND l.quantity IS NOT NULL),
d AS (SELECT nombre, fecha, CAST(sum(bq) AS DOUBLE) AS bq, CAST(sum(bt) AS DOUBLE) AS bt,
             CAST(sum(sq) AS DOUBLE) AS sq FROM ev GROUP BY 1, 2),
e AS (SELECT *, row_number() OVER (PARTITION BY nombre ORDER BY fecha) AS rn FROM d
      WHERE nombre IN (SELECT nombre FROM d WHERE bq > 0)),
r AS (
  SELECT nombre, CAST(0 AS BIGINT) AS rn, CAST(0 AS DOUBLE) AS stock,
         CAST(NULL AS DOUBLE) AS avg_cost FROM (SELECT DISTINCT nombre FROM e)
  UNION ALL
  SELECT e.nombre, e.rn,
         CASE WHEN e.bq > 0 THEN r.stock + e.bq ELSE r.stock END - e.sq,
         CASE WHEN e.bq > 0 THEN
           CASE WHEN r.avg_cost IS NULL OR r.stock <= 0 THEN e.bt / e.bq
                ELSE (r.stock * r.avg_cost + e.bt) / (r.stock + e.bq) END
         ELSE r.avg_cost END
  FROM r JOIN e ON e.nombre = r.nombre AND e.rn = r.rn + 1)
SELECT r.nombre, stock, avg_cost, last_date
FROM r JOIN (SELECT nombre, max(rn) AS n, max(fecha) AS last_date FROM e GROUP BY 1) m
  ON m.nombre = r.nombre AND r.rn = m.n
"""
