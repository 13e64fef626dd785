"""Purchase costing per product name.

All statistics come from one pass over the purchase lines.  The lines are
first pre-aggregated by (name, supplier, date) in a hash aggregate whose
buffers are fixed-width, so Spark combines map-side and a product holding a
large share of all lines never reaches one task whole.  Everything after that
works on the much smaller daily table.

Definitions (names are compared exactly, null names are dropped):

* ``cantidad`` / ``total``: sums of quantity and line total, 0 when all null.
* ``proveedor``: the non-null supplier on the most lines (not the most
  units), ties to the smallest name in binary order, null when all are null.
* ``fecha_ult_compra``: the latest purchase date.
* ``promedio``: ``total / cantidad`` truncated toward zero, null when 0.
* ``precio_ult_compra``: the largest truncated unit cost among lines dated on
  the last purchase date; lines with a null or zero quantity or a null total
  are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendero.functions.money import trunc_quotient
from tendero.schemas import MONEY


def daily_purchases(lines: DataFrame, key: str = "nombre") -> DataFrame:
    """Pre-aggregate purchase lines by (key, proveedor, fecha)."""
    return (
        lines.where(F.col(key).isNotNull())
        .groupBy(key, "proveedor", "fecha")
        .agg(
            F.count("*").alias("n_lines"),
            F.sum("cantidad").alias("q"),
            F.sum("total").alias("t"),
            F.max(trunc_quotient("total", "cantidad")).alias("top_unit"),
        )
    )


def supplier_summary(daily: DataFrame, key: str = "nombre") -> DataFrame:
    """Per (key, proveedor): lines, sums and the (last date, top unit cost) pair."""
    return daily.groupBy(key, "proveedor").agg(
        F.sum("n_lines").alias("lines"),
        F.sum("q").alias("q"),
        F.sum("t").alias("t"),
        F.max(F.struct("fecha", "top_unit")).alias("last"),
    )


def name_summary(lines: DataFrame, key: str = "nombre") -> DataFrame:
    """Every per-key statistic from one chain of aggregations over one scan.

    Columns: key, cantidad_sum, total_sum (full precision), fecha_ult_compra,
    precio_ult_compra, proveedor, lines (of that supplier), suppliers.
    """
    per_supplier = supplier_summary(daily_purchases(lines, key), key)
    # Smallest (-lines, name): the most lines, ties to the smallest name.
    best = F.min(F.when(F.col("proveedor").isNotNull(),
                        F.struct((-F.col("lines")).alias("neg_lines"),
                                 F.col("proveedor").alias("name"))))
    # Largest (date, unit): the latest date, then the highest cost on it.
    last = F.max("last")
    return per_supplier.groupBy(key).agg(
        F.coalesce(F.sum("q"), F.lit(0)).alias("cantidad_sum"),
        F.coalesce(F.sum("t"), F.lit(0)).alias("total_sum"),
        last.getField("fecha").alias("fecha_ult_compra"),
        last.getField("top_unit").alias("precio_ult_compra"),
        best.getField("name").alias("proveedor"),
        F.coalesce(-best.getField("neg_lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.count("proveedor").cast("bigint").alias("suppliers"),
    )


def purchase_stats(lines: DataFrame, key: str = "nombre") -> DataFrame:
    """Per key: cantidad, total, proveedor, fecha_ult_compra, promedio, precio_ult_compra."""
    return name_summary(lines, key).select(
        key,
        F.col("cantidad_sum").cast(MONEY).alias("cantidad"),
        F.col("total_sum").cast(MONEY).alias("total"),
        "proveedor",
        "fecha_ult_compra",
        trunc_quotient("total_sum", "cantidad_sum").alias("promedio"),
        "precio_ult_compra",
    )


def latest_lines(lines: DataFrame, key: str = "nombre") -> DataFrame:
    """Every line dated on its key's latest date, ties kept, plus that date.

    The lines are read once.  Spark applies the rank's limit in each task before the
    shuffle, so of a hot key only the latest lines of each task meet.
    """
    latest_first = Window.partitionBy(key).orderBy(F.desc("fecha"))
    dated = lines.where(F.col(key).isNotNull() & F.col("fecha").isNotNull())
    return dated.withColumn("_rank", F.rank().over(latest_first)).where("_rank = 1").drop(
        "_rank").withColumn("fecha_ult_compra", F.col("fecha"))
