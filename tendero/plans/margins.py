"""Reports that join sales with purchases or with the catalog."""

from __future__ import annotations

from decimal import Decimal

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tendero.functions.catalog import product_family
from tendero.functions.labels import month_of
from tendero.functions.money import trunc_quotient
from tendero.operators.flatten import line_elements
from tendero.plans.documents import (
    DOCUMENT_VIEWS_SQL,
    trunc_quotient_sql,
    array_count,
    array_total,
    current_catalog,
    purchase_bills,
    sold_invoices,
)
from tendero.plans.sales import sold_line_rows
from tendero.schemas import MONEY
from tendero.sources.landed import integer_id


def bought_line_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Bought lines: product lines of current 'bill' bills that are not void."""
    return line_elements(purchase_bills(spark, tables), "purchases.items",
                         header=("date", "provider"))


def sales_vs_purchases_monthly(spark: SparkSession, tables: str) -> DataFrame:
    """Per month: sold revenue and units against bought spend and units."""
    def monthly(docs: DataFrame, array: str, prefix: str) -> DataFrame:
        per_doc = docs.where(array_count(array) > 0).select(
            month_of("date").alias("month"),
            array_total(array, "total").alias("t"),
            array_total(array, "quantity").alias("q"))
        return per_doc.groupBy("month").agg(
            F.sum("t").alias(f"{prefix}_t"), F.sum("q").alias(f"{prefix}_q"))

    sold = monthly(sold_invoices(spark, tables), "items", "s")
    bought = monthly(purchase_bills(spark, tables), "purchases.items", "b")
    zero = F.lit(0)
    j = sold.join(bought, "month", "full_outer")
    revenue = F.coalesce(F.col("s_t"), zero)
    spend = F.coalesce(F.col("b_t"), zero)
    return j.select(
        "month",
        revenue.cast(MONEY).alias("revenue"),
        F.coalesce(F.col("s_q"), zero).cast(MONEY).alias("units_sold"),
        spend.cast(MONEY).alias("spend"),
        F.coalesce(F.col("b_q"), zero).cast(MONEY).alias("units_bought"),
        (revenue - spend).cast(MONEY).alias("net"),
    )


def purchase_cost_by_name(spark: SparkSession, tables: str) -> DataFrame:
    """Per exact bought name: summed quantity and spend, and the truncated average cost."""
    bought = bought_line_rows(spark, tables).where(F.col("name").isNotNull())
    g = bought.groupBy(F.col("name").alias("nombre")).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("bq"),
        F.coalesce(F.sum("total"), F.lit(0)).alias("bt"))
    return g.withColumn("avg_cost", trunc_quotient("bt", "bq"))


def gross_margin_by_product(spark: SparkSession, tables: str) -> DataFrame:
    """Per name sold and bought: units, revenue, average cost, cost of sales and margin."""
    sold = sold_line_rows(spark, tables).where(F.col("name").isNotNull())
    s = sold.groupBy(F.col("name").alias("nombre")).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units_sold"),
        F.coalesce(F.sum("total"), F.lit(0)).alias("revenue"))
    costs = purchase_cost_by_name(spark, tables).select("nombre", "avg_cost")
    j = s.join(costs, "nombre", "inner")
    cost_of_sales = F.col("units_sold") * F.col("avg_cost")
    margin = F.col("revenue") - cost_of_sales
    return j.select(
        "nombre",
        F.col("units_sold").cast(MONEY).alias("units_sold"),
        F.col("revenue").cast(MONEY).alias("revenue"),
        "avg_cost",
        cost_of_sales.cast(MONEY).alias("cost_of_sales"),
        margin.cast(MONEY).alias("margin"),
        (margin.cast("double") / F.when(F.col("revenue") != 0, F.col("revenue")).cast("double"))
        .alias("margin_pct"),
    )


def family_by_name(catalog: DataFrame) -> DataFrame:
    """Per exact catalog name: the family of the item with the smallest integer id."""
    items = catalog.select(integer_id("id").alias("item_id"), "name",
                           product_family("customFields").alias("familia"))
    return items.groupBy("name").agg(
        F.min_by("familia", "item_id").alias("familia"))


def sales_by_family(spark: SparkSession, tables: str) -> DataFrame:
    """Per (month, catalog family): sold lines, units and revenue."""
    # Lines are summed per name first, so a name's lines never meet in the join.
    per_name = sold_line_rows(spark, tables).groupBy("name", month_of("date").alias("month")).agg(
        F.count("*").alias("n"), F.sum("quantity").alias("q"), F.sum("total").alias("t"))
    fam = family_by_name(current_catalog(spark, tables))
    return per_name.join(fam, "name", "left").groupBy("month", "familia").agg(
        F.sum("n").alias("lines"),
        F.sum("q").cast(MONEY).alias("units"),
        F.sum("t").cast(MONEY).alias("revenue"),
    )


def ledger_days(spark: SparkSession, tables: str) -> DataFrame:
    """Per (kind, name, date): units ``q`` and amount ``t``.

    ``kind`` is 'sale' for sold lines, 'cost' for bought lines that tell a unit cost and
    'expense' for the bills' expense lines, which have no name here.
    """
    sales = sold_line_rows(spark, tables).select(
        F.lit("sale").alias("kind"), "name", "date", F.col("quantity").alias("q"),
        F.col("total").alias("t"))
    told = F.filter("purchases.items", lambda x: (x["quantity"] > 0) & x["total"].isNotNull()
                    & x["name"].isNotNull())
    nothing = F.lit(None)
    entries = F.concat(
        F.coalesce(F.transform(told, lambda x: F.struct(
            F.lit("cost").alias("kind"), x["name"].alias("name"), x["quantity"].alias("q"),
            x["total"].alias("t"))), F.array()),
        F.coalesce(F.transform("purchases.categories", lambda x: F.struct(
            F.lit("expense").alias("kind"), nothing.cast("string").alias("name"),
            nothing.cast(MONEY).alias("q"), x["total"].alias("t"))), F.array()))
    spent = purchase_bills(spark, tables).select("date", F.explode(entries).alias("e")).select(
        "e.kind", "e.name", "date", "e.q", "e.t")
    return sales.unionByName(spent).groupBy("kind", "name", "date").agg(
        F.sum("q").alias("q"), F.sum("t").alias("t"))


def income_statement(spark: SparkSession, tables: str) -> DataFrame:
    """Per month: revenue, cost of the goods sold, gross profit, expenses and result.

    A sold unit costs what the name cost on its latest bill date up to the sale, or on
    its first bill date if it was sold earlier.  Both are found by a window over a name's
    days, not its lines.  Names never bought cost nothing; ``uncosted_revenue`` is theirs.
    """
    days = ledger_days(spark, tables).withColumn("unit", F.when(
        F.col("kind") == "cost", F.col("t").cast("double") / F.col("q").cast("double")))
    in_order = Window.partitionBy("name").orderBy("date", F.col("kind") != "cost")
    unit = F.coalesce(
        F.last("unit", ignorenulls=True).over(
            in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        F.first("unit", ignorenulls=True).over(
            in_order.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    priced = days.withColumn("unit", unit).where("kind != 'cost'")
    sale = F.col("kind") == "sale"

    def amount(which: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(which, F.col("t"))), F.lit(0)).cast(MONEY)

    monthly = priced.groupBy(month_of("date").alias("month")).agg(
        amount(sale).alias("revenue"),
        F.coalesce(F.sum(F.when(sale, F.col("q").cast("double") * F.col("unit"))), F.lit(0.0))
        .alias("cost_of_sales"),
        amount(~sale).alias("expenses"),
        amount(sale & F.col("unit").isNull()).alias("uncosted_revenue"))
    gross = F.col("revenue").cast("double") - F.col("cost_of_sales")
    return monthly.select(
        "month", "revenue", "cost_of_sales", gross.alias("gross_profit"), "expenses",
        (gross - F.col("expenses").cast("double")).alias("result"), "uncosted_revenue")


HOT_SHARES = 16


def price_list_deviations(spark: SparkSession, tables: str,
                          start: dt.date = dt.date(2024, 5, 1),
                          end: dt.date = dt.date(2024, 5, 31),
                          price_list: str = "1", tolerance: float = 0.10) -> DataFrame:
    """Sold lines in [start, end] priced more than ``tolerance`` away from the list price.

    Each list price is there ``HOT_SHARES`` times, so that many tasks share the lines of
    a product that sells much.
    """
    lines = sold_line_rows(spark, tables).where(
        F.col("date").between(F.lit(start), F.lit(end))
        & F.col("product_id").isNotNull() & F.col("price").isNotNull())
    lines = lines.withColumns({
        "pid": integer_id("product_id"),
        "_share": F.pmod(F.xxhash64("doc_id"), F.lit(HOT_SHARES)).cast("int")})
    list_prices = current_catalog(spark, tables).select(
        integer_id("id").alias("pid"),
        F.get(F.filter("price", lambda p: p.getField("idPriceList") == F.lit(price_list)), 0)
        .getField("price").alias("list_price"),
    ).where(F.col("list_price").isNotNull())
    shares = F.explode(F.sequence(F.lit(0), F.lit(HOT_SHARES - 1)))
    j = lines.join(list_prices.withColumn("_share", shares), ["pid", "_share"], "inner")
    deviation = (F.col("price") - F.col("list_price")).cast("double") / F.when(
        F.col("list_price") != 0, F.col("list_price")).cast("double")
    return j.select(
        "doc_id", "line_no", F.col("pid").alias("product_id"), F.col("name").alias("nombre"),
        "price", "list_price", deviation.alias("deviation"),
        # As decimals, so that a deviation of exactly the tolerance isn't above it.
    ).where((F.col("list_price") != 0) & (
        F.abs(F.col("price") - F.col("list_price"))
        > F.abs("list_price") * F.lit(Decimal(str(tolerance)))))


# Reference SQL (DuckDB) for the reports above.
SALES_VS_PURCHASES_MONTHLY_SQL = f"""
WITH {DOCUMENT_VIEWS_SQL},
s AS (SELECT strftime(date, '%Y-%m') AS month, sum(l.total) AS rt, sum(l.quantity) AS rq
      FROM sold_lines GROUP BY 1),
b AS (SELECT strftime(date, '%Y-%m') AS month, sum(l.total) AS bt, sum(l.quantity) AS bq
      FROM bought_lines GROUP BY 1)
SELECT coalesce(s.month, b.month) AS month,
       CAST(coalesce(rt, 0) AS DECIMAL(18,4)) AS revenue,
       CAST(coalesce(rq, 0) AS DECIMAL(18,4)) AS units_sold,
       CAST(coalesce(bt, 0) AS DECIMAL(18,4)) AS spend,
       CAST(coalesce(bq, 0) AS DECIMAL(18,4)) AS units_bought,
       CAST(coalesce(rt, 0) - coalesce(bt, 0) AS DECIMAL(18,4)) AS net
FROM s FULL OUTER JOIN b ON s.month = b.month
"""

GROSS_MARGIN_BY_PRODUCT_SQL = f"""
WITH {DOCUMENT_VIEWS_SQL},
s AS (SELECT l.name AS nombre, coalesce(sum(l.quantity), 0) AS u, coalesce(sum(l.total), 0) AS r
      FROM sold_lines WHERE l.name IS NOT NULL GROUP BY 1),
b AS (SELECT l.name AS nombre, coalesce(sum(l.quantity), 0) AS q, coalesce(sum(l.total), 0) AS t
      FROM bought_lines WHERE l.name IS NOT NULL GROUP BY 1),
j AS (SELECT s.nombre, u, r, CAST({trunc_quotient_sql("t", "q")} AS BIGINT) AS avg_cost
      FROM s JOIN b ON s.nombre = b.nombre)
SELECT nombre, CAST(u AS DECIMAL(18,4)) AS units_sold, CAST(r AS DECIMAL(18,4)) AS revenue,
       avg_cost, CAST(u * avg_cost AS DECIMAL(18,4)) AS cost_of_sales,
       CAST(r - u * avg_cost AS DECIMAL(18,4)) AS margin,
       CAST(r - u * avg_cost AS DOUBLE) / NULLIF(CAST(r AS DOUBLE), 0) AS margin_pct
FROM j
"""

SALES_BY_FAMILY_SQL = f"""
WITH {DOCUMENT_VIEWS_SQL},
fam AS (SELECT name, arg_min(customFields[2].value, doc_id) AS familia FROM cur_prod
        GROUP BY name)
SELECT strftime(s.date, '%Y-%m') AS month, f.familia, count(*) AS lines,
       CAST(sum(s.l.quantity) AS DECIMAL(18,4)) AS units,
       CAST(sum(s.l.total) AS DECIMAL(18,4)) AS revenue
FROM sold_lines s LEFT JOIN fam f ON f.name = s.l.name GROUP BY ALL
"""

INCOME_STATEMENT_SQL = f"""
WITH {DOCUMENT_VIEWS_SQL},
s AS (SELECT date, l.name AS name, l.quantity AS q, l.total AS t FROM sold_lines),
c AS (SELECT l.name AS name, date,
             CAST(sum(l.total) AS DOUBLE) / CAST(sum(l.quantity) AS DOUBLE) AS unit
      FROM bought_lines WHERE l.quantity > 0 AND l.total IS NOT NULL AND l.name IS NOT NULL
      GROUP BY ALL),
f AS (SELECT name, arg_min(unit, date) AS unit FROM c GROUP BY name),
x AS (SELECT s.date, s.q, s.t, coalesce(c.unit, f.unit) AS unit
      FROM s ASOF LEFT JOIN c ON s.name = c.name AND s.date >= c.date
      LEFT JOIN f ON f.name = s.name),
e AS (SELECT date, unnest(purchases.categories) AS l FROM cur_bill
      WHERE type = 'bill' AND status <> 'void'),
m AS (SELECT strftime(date, '%Y-%m') AS month, t AS r, coalesce(q * unit, 0) AS c, 0 AS e,
             CASE WHEN unit IS NULL THEN t END AS u FROM x
      UNION ALL SELECT strftime(date, '%Y-%m'), 0, 0, l.total, 0 FROM e),
g AS (SELECT month, coalesce(sum(r), 0) AS r, sum(c) AS c, coalesce(sum(e), 0) AS e,
             coalesce(sum(u), 0) AS u FROM m GROUP BY month)
SELECT month, CAST(r AS DECIMAL(18,4)) AS revenue, c AS cost_of_sales, r - c AS gross_profit,
       CAST(e AS DECIMAL(18,4)) AS expenses, r - c - e AS result,
       CAST(u AS DECIMAL(18,4)) AS uncosted_revenue
FROM g
"""

PRICE_LIST_DEVIATIONS_SQL = f"""
WITH {DOCUMENT_VIEWS_SQL},
lp AS (SELECT doc_id AS pid, [p.price for p in price if p.idPriceList = '1'][1] AS list_price
       FROM cur_prod),
x AS (SELECT s.doc_id, CAST(s.line_no AS INTEGER) AS line_no, CAST(l.id AS BIGINT) AS product_id,
             l.name AS nombre, l.price AS price, lp.list_price,
             CAST(l.price - lp.list_price AS DOUBLE)
               / NULLIF(CAST(lp.list_price AS DOUBLE), 0) AS deviation
      FROM sold_lines s JOIN lp ON lp.pid = CAST(s.l.id AS BIGINT)
      WHERE s.date BETWEEN DATE '2024-05-01' AND DATE '2024-05-31'
        AND s.l.id IS NOT NULL AND s.l.price IS NOT NULL AND lp.list_price IS NOT NULL)
SELECT * FROM x WHERE list_price <> 0 AND abs(price - list_price) > abs(list_price) * 0.10
"""
