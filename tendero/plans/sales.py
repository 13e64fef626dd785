"""Sales reports over the current state of the invoices.

Sold invoices are the latest-fetched copy per id whose status is neither
'void' nor 'draft'; sold lines are the elements of their ``items``.  Sums skip
nulls.  Reports that only need per-invoice totals fold the line array with a
higher-order function instead of exploding it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tendero.functions.labels import DEFAULT_SELLER, month_of, seller_or_default
from tendero.operators.copies import latest_copy
from tendero.operators.flatten import line_elements
from tendero.plans.documents import (
    DOCUMENT_VIEWS_SQL,
    array_count,
    sold_invoices,
    values_total,
    zip_fields,
)
from tendero.schemas import MONEY
from tendero.sources import landed

REPORT_DATE = dt.date(2024, 6, 1)


def _money(c) -> F.Column:
    return c.cast(MONEY)


def sold_line_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Sold lines: doc_id, line_no, date, client, product_id, name, price, discount, quantity, total."""
    return line_elements(sold_invoices(spark, tables), "items", header=("date", "client"))


def daily_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Per invoice date: sold invoices, lines, units and revenue.

    Each landed copy is first reduced to its date, status and line sums, read
    from ``items.quantity`` and ``items.total`` alone: the scan prunes every
    other line field, and the latest-copy window shuffles a few scalars per
    copy instead of line arrays.
    """
    copies = landed.with_doc_id(landed.read_invoices(spark, tables)).select(
        "doc_id", "fetched_at", "date", "status",
        array_count(F.col("items.total")).alias("n"),
        values_total("items.quantity").alias("q"),
        values_total("items.total").alias("t"),
    )
    per_invoice = latest_copy(copies).where(~F.col("status").isin("void", "draft"))
    return per_invoice.groupBy("date").agg(
        F.count("*").alias("invoices"),
        F.sum("n").cast("bigint").alias("lines"),
        _money(F.sum("q")).alias("units"),
        _money(F.sum("t")).alias("revenue"),
    )


def sales_by_product(spark: SparkSession, tables: str) -> DataFrame:
    """Per exact line name: units, revenue, lines, distinct invoices, first and last date.

    Lines are narrowed to name, quantity and total before the latest-copy
    window, so the scan reads only those line fields.
    """
    copies = landed.with_doc_id(landed.read_invoices(spark, tables)).select(
        "doc_id", "fetched_at", "date", "status",
        zip_fields("items", ("name", "quantity", "total")).alias("items"))
    sold = latest_copy(copies).where(~F.col("status").isin("void", "draft"))
    lines = sold.select("doc_id", "date", F.explode("items").alias("l")).select(
        "doc_id", "date", "l.name", "l.quantity", "l.total").where(F.col("name").isNotNull())
    # One row per (name, invoice) first: the distinct count becomes a plain count.
    per_doc = lines.groupBy("name", "doc_id").agg(
        F.sum("quantity").alias("q"), F.sum("total").alias("t"),
        F.count("*").alias("n"), F.min("date").alias("date"))
    return per_doc.groupBy("name").agg(
        _money(F.coalesce(F.sum("q"), F.lit(0))).alias("units"),
        _money(F.coalesce(F.sum("t"), F.lit(0))).alias("revenue"),
        F.sum("n").cast("bigint").alias("lines"),
        F.count("*").alias("invoices"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    ).withColumnRenamed("name", "nombre")


def sales_by_seller(spark: SparkSession, tables: str,
                    default_seller: str = DEFAULT_SELLER) -> DataFrame:
    """Per (month, seller): sold invoices, billed revenue and amount paid."""
    inv = sold_invoices(spark, tables).select(
        month_of("date").alias("month"),
        seller_or_default("seller", default_seller).alias("vendedor"),
        "total", "totalPaid")
    return inv.groupBy("month", "vendedor").agg(
        F.count("*").alias("invoices"),
        _money(F.sum("total")).alias("revenue"),
        _money(F.sum("totalPaid")).alias("paid"),
    )


def sales_by_payment_method(spark: SparkSession, tables: str) -> DataFrame:
    """Per (month, payment method): invoices, billed, paid and the method's share of paid."""
    inv = sold_invoices(spark, tables).select(
        month_of("date").alias("month"), F.col("paymentMethod").alias("metodo"),
        "total", "totalPaid")
    g = inv.groupBy("month", "metodo").agg(
        F.count("*").alias("invoices"),
        F.sum("total").alias("billed"),
        F.sum("totalPaid").alias("paid"),
    )
    month_paid = F.sum("paid").over(Window.partitionBy("month"))
    return g.select(
        "month", "metodo", "invoices", _money(F.col("billed")).alias("billed"),
        _money(F.col("paid")).alias("paid"),
        (F.col("paid").cast("double") / F.when(month_paid != 0, month_paid).cast("double"))
        .alias("share"),
    )


def monthly_top_products(spark: SparkSession, tables: str, top: int = 10) -> DataFrame:
    """The ``top`` products by revenue in each month (then units, then name)."""
    lines = sold_line_rows(spark, tables).where(F.col("name").isNotNull())
    g = lines.groupBy(month_of("date").alias("month"), F.col("name").alias("nombre")).agg(
        F.coalesce(F.sum("total"), F.lit(0)).alias("revenue"),
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"),
    )
    w = Window.partitionBy("month").orderBy(
        F.col("revenue").desc(), F.col("units").desc(), F.col("nombre").asc())
    ranked = g.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("month", F.col("rank").cast("int"), "nombre",
                         _money(F.col("revenue")).alias("revenue"),
                         _money(F.col("units")).alias("units"))


def customer_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per client id: purchases, spend, first/last date, name spellings and latest name."""
    inv = sold_invoices(spark, tables).where(F.col("client").isNotNull()).select(
        F.col("client.id").alias("client_id"), F.col("client.name").alias("name"),
        "doc_id", "date", "datetime", "total")
    latest = F.struct("date", "datetime", "doc_id")
    # Per (client, spelling) first, so spellings are counted without a distinct
    # aggregate and a client with a huge share of invoices is combined map-side.
    per_name = inv.groupBy("client_id", "name").agg(
        F.count("*").alias("n"), F.sum("total").alias("t"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.max(latest).alias("latest"))
    return per_name.groupBy("client_id").agg(
        F.sum("n").alias("invoices"),
        _money(F.sum("t")).alias("spend"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.count("name").alias("names"),
        F.max_by("name", "latest").alias("name"),
    ).select("client_id", F.col("invoices").cast("bigint"), "spend", "first_date",
             "last_date", "names", "name")


def receivables_by_client(spark: SparkSession, tables: str,
                          as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Per client id: open invoices, open balance, overdue part and oldest due date."""
    open_inv = sold_invoices(spark, tables).where(
        (F.col("status") == "open") & F.col("client").isNotNull())
    balance = F.col("total") - F.coalesce(F.col("totalPaid"), F.lit(0))
    inv = open_inv.select(F.col("client.id").alias("client_id"), "dueDate",
                          balance.alias("balance"))
    overdue = F.when(F.col("dueDate") < F.lit(as_of), F.col("balance")).otherwise(F.lit(0))
    return inv.groupBy("client_id").agg(
        F.count("*").alias("open_invoices"),
        _money(F.sum("balance")).alias("balance"),
        _money(F.sum(overdue)).alias("overdue"),
        F.min("dueDate").alias("oldest_due"),
    )


def sales_hour_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per (ISO weekday, hour) of the invoice time: invoices, revenue and average ticket."""
    inv = sold_invoices(spark, tables).where(F.col("datetime").isNotNull()).select(
        (F.weekday("datetime") + 1).cast("int").alias("weekday"),
        F.hour("datetime").cast("int").alias("hour"), "total")
    g = inv.groupBy("weekday", "hour").agg(
        F.count("*").alias("invoices"), F.sum("total").alias("revenue"))
    return g.select("weekday", "hour", "invoices", _money(F.col("revenue")).alias("revenue"),
                    (F.col("revenue").cast("double") / F.col("invoices")).alias("avg_ticket"))


def approx_daily_distinct_clients(spark: SparkSession, tables: str,
                                  lg_config_k: int = 14) -> DataFrame:
    """Per invoice date: HyperLogLog estimate of distinct client ids, exact invoice count.

    The DataSketches HLL sketch keeps a small day as a list of hashed ids, so
    small counts are exact and a partial sketch per (task, date) stays tiny;
    large days switch to 2^``lg_config_k`` registers (about 0.8 % relative
    error at 14).  Sketches merge map-side, so no day's ids meet in one task.
    """
    inv = sold_invoices(spark, tables).select("date", F.col("client.id").alias("client_id"))
    return inv.groupBy("date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("client_id", lg_config_k))
        .cast("double").alias("clients_est"),
        F.count("*").alias("invoices"),
    )


def approx_top_products(spark: SparkSession, tables: str, top: int = 20) -> DataFrame:
    """The ``top`` most frequently sold names with their line counts.

    Counting lines per name is a map-side-combined hash aggregate whose output
    is one row per name, so the counts are exact at no extra cost.
    """
    lines = sold_line_rows(spark, tables).where(F.col("name").isNotNull())
    counts = lines.groupBy(F.col("name").alias("nombre")).agg(F.count("*").alias("n"))
    w = Window.orderBy(F.col("n").desc(), F.col("nombre").asc())
    # The window sees one row per name, already aggregated.
    top_rows = counts.orderBy(F.col("n").desc(), F.col("nombre").asc()).limit(top)
    return top_rows.select(F.row_number().over(w).cast("int").alias("rank"), "nombre",
                           F.col("n").cast("double").alias("lines_est"))


# Reference SQL (DuckDB) for the reports above.
DAILY_SALES_SQL = f"""
WITH {DOCUMENT_VIEWS_SQL},
per AS (SELECT date, coalesce(len(items), 0) AS n,
               coalesce(list_sum([coalesce(x.quantity, 0) for x in items]), 0) AS q,
               coalesce(list_sum([coalesce(x.total, 0) for x in items]), 0) AS t FROM sold)
SELECT date, count(*) AS invoices, CAST(sum(n) AS BIGINT) AS lines,
       CAST(sum(q) AS DECIMAL(18,4)) AS units, CAST(sum(t) AS DECIMAL(18,4)) AS revenue
FROM per GROUP BY date
"""

SALES_BY_PRODUCT_SQL = f"""
WITH {DOCUMENT_VIEWS_SQL}
SELECT l.name AS nombre, CAST(coalesce(sum(l.quantity), 0) AS DECIMAL(18,4)) AS units,
       CAST(coalesce(sum(l.total), 0) AS DECIMAL(18,4)) AS revenue, count(*) AS lines,
       count(DISTINCT doc_id) AS invoices, min(date) AS first_date, max(date) AS last_date
FROM sold_lines WHERE l.name IS NOT NULL GROUP BY l.name
"""

SALES_BY_SELLER_SQL = f"""
WITH {DOCUMENT_VIEWS_SQL}
SELECT strftime(date, '%Y-%m') AS month,
       CASE WHEN seller IS NULL THEN 'No se ha registrado un vendedor' ELSE seller.name END
         AS vendedor,
       count(*) AS invoices, CAST(sum(total) AS DECIMAL(18,4)) AS revenue,
       CAST(sum(totalPaid) AS DECIMAL(18,4)) AS paid
FROM sold GROUP BY ALL
"""

SALES_BY_PAYMENT_METHOD_SQL = f"""
WITH {DOCUMENT_VIEWS_SQL},
g AS (SELECT strftime(date, '%Y-%m') AS month, paymentMethod AS metodo, count(*) AS invoices,
             sum(total) AS billed, sum(totalPaid) AS paid FROM sold GROUP BY ALL)
SELECT month, metodo, invoices, CAST(billed AS DECIMAL(18,4)) AS billed,
       CAST(paid AS DECIMAL(18,4)) AS paid,
       CAST(paid AS DOUBLE) / NULLIF(CAST(sum(paid) OVER (PARTITION BY month) AS DOUBLE), 0)
         AS share
FROM g
"""

MONTHLY_TOP_PRODUCTS_SQL = f"""
WITH {DOCUMENT_VIEWS_SQL},
g AS (SELECT strftime(date, '%Y-%m') AS month, l.name AS nombre,
             coalesce(sum(l.total), 0) AS revenue, coalesce(sum(l.quantity), 0) AS units
      FROM sold_lines WHERE l.name IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY month
                                   ORDER BY revenue DESC, units DESC, nombre) AS rank FROM g)
SELECT month, CAST(rank AS INTEGER) AS rank, nombre, CAST(revenue AS DECIMAL(18,4)) AS revenue,
       CAST(units AS DECIMAL(18,4)) AS units FROM r WHERE rank <= 10
"""

CUSTOMER_SUMMARY_SQL = f"""
WITH {DOCUMENT_VIEWS_SQL},
c AS (SELECT * FROM sold WHERE client IS NOT NULL)
SELECT client.id AS client_id, count(*) AS invoices, CAST(sum(total) AS DECIMAL(18,4)) AS spend,
       min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT client.name) AS names,
       arg_max(client.name, (date, datetime, doc_id), 1)[1] AS name
FROM c GROUP BY client.id
"""

RECEIVABLES_BY_CLIENT_SQL = f"""
WITH {DOCUMENT_VIEWS_SQL},
o AS (SELECT client.id AS client_id, dueDate, total - coalesce(totalPaid, 0) AS balance
      FROM sold WHERE status = 'open' AND client IS NOT NULL)
SELECT client_id, count(*) AS open_invoices, CAST(sum(balance) AS DECIMAL(18,4)) AS balance,
       CAST(sum(CASE WHEN dueDate < DATE '2024-06-01' THEN balance ELSE 0 END)
            AS DECIMAL(18,4)) AS overdue,
       min(dueDate) AS oldest_due
FROM o GROUP BY client_id
"""

SALES_HOUR_PROFILE_SQL = f"""
WITH {DOCUMENT_VIEWS_SQL}
SELECT CAST(isodow(datetime) AS INTEGER) AS weekday, CAST(hour(datetime) AS INTEGER) AS hour,
       count(*) AS invoices, CAST(sum(total) AS DECIMAL(18,4)) AS revenue,
       CAST(sum(total) AS DOUBLE) / count(*) AS avg_ticket
FROM sold WHERE datetime IS NOT NULL GROUP BY ALL
"""
