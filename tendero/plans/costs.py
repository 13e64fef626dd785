"""Purchase cost statistics and the product cost report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.functions.catalog import product_family, stock_on_hand, stock_start_date
from tendero.operators.copies import earliest_copy
from tendero.operators.costing import latest_lines, name_summary
from tendero.operators.costing import purchase_stats as stats_of
from tendero.plans.documents import (
    DOCUMENT_VIEWS_SQL,
    current_catalog,
    purchase_line_table,
    trunc_quotient_sql,
    zip_fields,
)
from tendero.schemas import MONEY
from tendero.sources import landed
from tendero.sources.landed import integer_id, with_doc_id

# The product looked up by ``product_purchase_history`` unless another is named.
DEFAULT_PRODUCT = "VIDRIO TEMPLADO UNIVERSAL"


def costing_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The purchase lines as costing reads them: nombre, cantidad, total, fecha, proveedor.

    The same lines as the purchase line table (bills of type 'bill', earliest
    copy per id), but narrowed to the three line fields costing uses before
    the copy window, so the scan reads nothing else of each line.
    """
    bills = with_doc_id(landed.read_bills(spark, tables)).where(F.col("type") == "bill").select(
        "doc_id", "fetched_at", F.col("date").alias("fecha"),
        F.col("provider.name").alias("proveedor"),
        zip_fields("purchases.items", ("name", "quantity", "total")).alias("items"))
    first = earliest_copy(bills)
    return first.select("fecha", "proveedor", F.explode("items").alias("l")).select(
        F.col("l.name").alias("nombre"), F.col("l.quantity").alias("cantidad"),
        F.col("l.total").alias("total"), "fecha", "proveedor")


def purchase_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per product name: quantity, spend, usual supplier, last date, truncated average cost."""
    return stats_of(costing_lines(spark, tables)).drop("precio_ult_compra")


def usual_supplier(spark: SparkSession, tables: str) -> DataFrame:
    """Per product name: the supplier on the most purchase lines."""
    return name_summary(costing_lines(spark, tables)).select(
        "nombre", "proveedor", "lines", "suppliers")


def last_purchase_price(spark: SparkSession, tables: str) -> DataFrame:
    """Per product name: highest truncated unit cost on its latest purchase date."""
    return name_summary(costing_lines(spark, tables)).select(
        "nombre", "fecha_ult_compra", "precio_ult_compra")


def latest_purchase_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Every purchase line dated on its product's latest purchase date."""
    return latest_lines(purchase_line_table(spark, tables)).select(
        "doc_id", "line_no", "nombre", "fecha", "cantidad", "total", "proveedor",
        "fecha_ult_compra")


def product_purchase_history(spark: SparkSession, tables: str,
                             name: str = DEFAULT_PRODUCT) -> DataFrame:
    """All purchase lines of one product, matched by exact name."""
    return purchase_line_table(spark, tables).where(F.col("nombre") == F.lit(name))


def catalog_report_columns(catalog: DataFrame) -> DataFrame:
    """Catalog items as report rows: name, stock, family and stock start date."""
    return catalog.select(
        integer_id("id").alias("item_id"),
        F.col("name").alias("nombre"),
        stock_on_hand("inventory").alias("cantidad_x"),
        product_family("customFields").alias("familia"),
        stock_start_date("inventory").alias("fecha-inicial"),
    )


def cost_report(catalog: DataFrame, purchase_lines: DataFrame) -> DataFrame:
    """Join catalog attributes with purchase statistics by exact name.

    Never-purchased items and purchases of uncatalogued names drop out, as
    do names without a dated purchase line.  Items sharing a name share its
    statistics.
    """
    return join_purchase_stats(catalog_report_columns(catalog), purchase_lines)


def join_purchase_stats(items: DataFrame, purchase_lines: DataFrame) -> DataFrame:
    """Report rows: items (nombre, cantidad_x, familia, fecha-inicial) joined by
    exact name with the purchase statistics of names with a dated purchase."""
    stats = stats_of(purchase_lines).where(F.col("fecha_ult_compra").isNotNull())
    return items.join(stats, "nombre", "inner").select(
        "nombre", "cantidad_x", "familia", "fecha-inicial", "proveedor",
        "fecha_ult_compra", "promedio", "precio_ult_compra")


def product_cost_report(spark: SparkSession, tables: str) -> DataFrame:
    """Stock, family, usual supplier, average and last purchase cost per catalog item."""
    return cost_report(current_catalog(spark, tables), costing_lines(spark, tables))


_Q = trunc_quotient_sql("sum(total)", "sum(cantidad)")
_U = trunc_quotient_sql("n.total", "n.cantidad")

# Reference SQL pieces: per-name statistics written as their direct
# definitions (mode by row_number, last price by joining the last date back).
_STATS_CTES = f"""
named AS (SELECT * FROM purchase_lines WHERE nombre IS NOT NULL),
sums AS (
  SELECT nombre, CAST(coalesce(sum(cantidad), 0) AS DECIMAL(18,4)) AS cantidad,
         CAST(coalesce(sum(total), 0) AS DECIMAL(18,4)) AS total,
         max(fecha) AS fecha_ult_compra, CAST({_Q} AS BIGINT) AS promedio
  FROM named GROUP BY nombre),
sup AS (
  SELECT nombre, proveedor, count(*) AS lines,
         row_number() OVER (PARTITION BY nombre ORDER BY count(*) DESC, proveedor) AS rk
  FROM named WHERE proveedor IS NOT NULL GROUP BY nombre, proveedor),
last_price AS (
  SELECT l.nombre, CAST(max(CASE WHEN n.total IS NOT NULL THEN {_U} END) AS BIGINT) AS price
  FROM sums l JOIN named n ON n.nombre = l.nombre AND n.fecha = l.fecha_ult_compra
  GROUP BY l.nombre)
"""

PURCHASE_STATS_SQL = f"""
WITH {DOCUMENT_VIEWS_SQL}, {_STATS_CTES}
SELECT s.nombre, s.cantidad, s.total, p.proveedor, s.fecha_ult_compra, s.promedio
FROM sums s LEFT JOIN (SELECT * FROM sup WHERE rk = 1) p ON p.nombre = s.nombre
"""

USUAL_SUPPLIER_SQL = f"""
WITH {DOCUMENT_VIEWS_SQL}, {_STATS_CTES},
names AS (SELECT nombre, count(DISTINCT proveedor) AS suppliers FROM named GROUP BY nombre)
SELECT n.nombre, p.proveedor, CAST(coalesce(p.lines, 0) AS BIGINT) AS lines,
       CAST(n.suppliers AS BIGINT) AS suppliers
FROM names n LEFT JOIN (SELECT * FROM sup WHERE rk = 1) p ON p.nombre = n.nombre
"""

LAST_PURCHASE_PRICE_SQL = f"""
WITH {DOCUMENT_VIEWS_SQL}, {_STATS_CTES}
SELECT s.nombre, s.fecha_ult_compra, lp.price AS precio_ult_compra
FROM sums s JOIN last_price lp ON lp.nombre = s.nombre
"""

LATEST_PURCHASE_ROWS_SQL = f"""
WITH {DOCUMENT_VIEWS_SQL}, {_STATS_CTES}
SELECT n.doc_id, n.line_no, n.nombre, n.fecha, n.cantidad, n.total, n.proveedor,
       s.fecha_ult_compra
FROM named n JOIN sums s ON n.nombre = s.nombre AND n.fecha = s.fecha_ult_compra
"""

PRODUCT_COST_REPORT_SQL = f"""
WITH {DOCUMENT_VIEWS_SQL}, {_STATS_CTES}
SELECT c.name AS nombre,
       CASE WHEN cardinality(c.inventory) > 1
            THEN TRY_CAST(trim(c.inventory['availableQuantity']) AS DECIMAL(18,4)) END
         AS cantidad_x,
       c.customFields[2].value AS familia,
       CASE WHEN cardinality(c.inventory) > 1
            THEN TRY_CAST(trim(c.inventory['initialQuantityDate']) AS DATE) END
         AS "fecha-inicial",
       p.proveedor, s.fecha_ult_compra, s.promedio, lp.price AS precio_ult_compra
FROM cur_prod c
JOIN sums s ON s.nombre = c.name
JOIN last_price lp ON lp.nombre = s.nombre
LEFT JOIN (SELECT * FROM sup WHERE rk = 1) p ON p.nombre = s.nombre
"""

PRODUCT_PURCHASE_HISTORY_SQL = f"""
WITH {DOCUMENT_VIEWS_SQL}
SELECT * FROM purchase_lines WHERE nombre = '{DEFAULT_PRODUCT}'
"""
