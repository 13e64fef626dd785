"""What suppliers' goods earned, and how prices moved against the year before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tendero.plans.documents import DOCUMENT_VIEWS_SQL
from tendero.plans.margins import bought_line_rows
from tendero.plans.sales import sold_line_rows
from tendero.schemas import MONEY


def supplier_results(spark: SparkSession, tables: str) -> DataFrame:
    """Per supplier: revenue, units sold and returned, cost and margin of its goods.

    Sold goods count for the supplier of the name's latest bought line up to the sale, at
    that line's unit cost.  Lines are summed per name and day first, so looking back goes
    over a name's days, however many lines it has.  Goods without a purchase before their
    sale have no supplier and cost nothing.
    """
    bought = bought_line_rows(spark, tables).where(
        "name is not null and provider.id is not null and total is not null and quantity > 0")
    unit = F.col("total").cast("double") / F.col("quantity").cast("double")
    supplied = bought.groupBy("name", "date").agg(F.max(F.struct(
        "doc_id", "line_no", F.col("provider.id").alias("provider_id"), unit.alias("unit")))
        .alias("source"))
    nothing = F.lit(0).cast(MONEY)
    quantity = F.coalesce("quantity", nothing)
    sold = sold_line_rows(spark, tables).groupBy("name", "date").agg(
        F.sum(F.coalesce("total", nothing)).alias("revenue"),
        F.sum(F.greatest(quantity, nothing)).alias("units"),
        F.sum(F.greatest(-quantity, nothing)).alias("returned"))
    so_far = Window.partitionBy("name").orderBy("date").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    days = sold.unionByName(supplied, allowMissingColumns=True).withColumn(
        "source", F.last("source", ignorenulls=True).over(so_far)).where("revenue is not null")
    cost = (F.col("units") - F.col("returned")).cast("double") * F.coalesce(
        "source.unit", F.lit(0.0))
    totals = days.withColumn("cost", cost).groupBy(
        F.col("source.provider_id").alias("provider_id")).agg(
        *[F.sum(c).cast(MONEY).alias(c) for c in ("revenue", "units", "returned")],
        F.sum("cost").alias("cost"))
    return totals.withColumn("margin", F.col("revenue").cast("double") - F.col("cost"))


def yearly_price_change(spark: SparkSession, tables: str) -> DataFrame:
    """Per side and month: how much more the same goods cost than a year before.

    Names that were traded in a month and in the same month of the year before are
    compared, weighted by what was traded now.
    """
    sides = [rows(spark, tables).select(F.lit(side).alias("side"), "name", "date", "quantity",
                                        "total")
             for side, rows in (("sale", sold_line_rows), ("purchase", bought_line_rows))]
    monthly = sides[0].unionByName(sides[1]).where(
        "name is not null and total is not null and quantity > 0").groupBy(
        "side", "name", F.trunc("date", "month").alias("month")).agg(
        F.sum("quantity").alias("q"), F.sum("total").alias("t"))
    # Each month's sums also stand for "a year before" twelve months on: no self-join.
    roles = F.explode(F.array(F.lit(0), F.lit(12)))
    met = monthly.withColumn("_later", roles).groupBy(
        "side", "name", F.add_months("month", F.col("_later")).alias("month")).agg(*[
            F.max(F.when(F.col("_later") == later, F.col(c))).alias(f"{c}_{when}")
            for later, when in ((0, "now"), (12, "before")) for c in ("q", "t")])
    before = F.col("q_now").cast("double") * F.col("t_before").cast("double") / F.col(
        "q_before").cast("double")
    compared = met.where("q_now is not null and q_before is not null").groupBy(
        "side", F.date_format("month", "yyyy-MM").alias("month")).agg(
        F.count("*").alias("names"), F.sum("t_now").cast(MONEY).alias("amount_now"),
        F.sum(before).alias("amount_before")).where("amount_before > 0")
    return compared.withColumn(
        "change", F.col("amount_now").cast("double") / F.col("amount_before") - 1)


# Reference SQL (DuckDB): each sold line looks up its own bought line.
SUPPLIER_RESULTS_SQL = f"""
WITH {DOCUMENT_VIEWS_SQL},
b AS (SELECT l.name AS name, date, provider.id AS provider_id,
             CAST(l.total AS DOUBLE) / CAST(l.quantity AS DOUBLE) AS unit
      FROM bought_lines
      WHERE l.name IS NOT NULL AND provider.id IS NOT NULL AND l.total IS NOT NULL
        AND l.quantity > 0
      QUALIFY row_number() OVER (PARTITION BY l.name, date
                                 ORDER BY doc_id DESC, line_no DESC) = 1),
s AS (SELECT l.name AS name, date, coalesce(l.total, 0) AS t, coalesce(l.quantity, 0) AS q
      FROM sold_lines)
SELECT b.provider_id, CAST(sum(t) AS DECIMAL(18,4)) AS revenue,
       CAST(sum(greatest(q, 0)) AS DECIMAL(18,4)) AS units,
       CAST(sum(greatest(-q, 0)) AS DECIMAL(18,4)) AS returned,
       sum(CAST(q AS DOUBLE) * coalesce(unit, 0)) AS cost,
       CAST(sum(t) AS DOUBLE) - sum(CAST(q AS DOUBLE) * coalesce(unit, 0)) AS margin
FROM s ASOF LEFT JOIN b ON s.name = b.name AND s.date >= b.date
GROUP BY b.provider_id
"""

YEARLY_PRICE_CHANGE_SQL = f"""
WITH {DOCUMENT_VIEWS_SQL},
x AS (SELECT 'sale' AS side, date, l FROM sold_lines
      UNION ALL SELECT 'purchase', date,
        struct_pack(id := l.id, name := l.name, description := l.description,
                    reference := NULL, price := l.price, discount := l.discount,
                    quantity := l.quantity, total := l.total) FROM bought_lines),
m AS (SELECT side, l.name AS name, date_trunc('month', date) AS month, sum(l.quantity) AS q,
             sum(l.total) AS t
      FROM x WHERE l.name IS NOT NULL AND l.total IS NOT NULL AND l.quantity > 0 GROUP BY ALL),
c AS (SELECT a.side, a.month, a.t, CAST(a.q AS DOUBLE) * CAST(b.t AS DOUBLE)
             / CAST(b.q AS DOUBLE) AS was
      FROM m a JOIN m b ON a.side = b.side AND a.name = b.name
                       AND a.month = b.month + INTERVAL 1 YEAR)
SELECT side, strftime(month, '%Y-%m') AS month, count(*) AS names,
       CAST(sum(t) AS DECIMAL(18,4)) AS amount_now, sum(was) AS amount_before,
       CAST(sum(t) AS DOUBLE) / sum(was) - 1 AS change
FROM c GROUP BY side, month HAVING sum(was) > 0
"""
