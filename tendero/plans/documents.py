"""Document views shared by the jobs: the copy each job reads.

Views narrow the line arrays to the fields the jobs use before any shuffle;
``arrays_zip`` of single fields lets the Parquet scan prune nested columns, so
long descriptions and notes are never read, let alone shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.operators.copies import earliest_copy, latest_copy
from tendero.operators.flatten import purchase_line_rows, sales_line_rows
from tendero.sources import landed

LINE_FIELDS = ("id", "name", "price", "discount", "quantity", "total")
CATEGORY_FIELDS = ("id", "name", "price", "quantity", "total")


def zip_fields(path: str, fields: tuple[str, ...]) -> Column:
    """The array at ``path`` rebuilt with only ``fields`` of each element."""
    return F.arrays_zip(*[F.col(f"{path}.{f}").alias(f) for f in fields])


def slim_invoices(invoices: DataFrame) -> DataFrame:
    return invoices.withColumn("items", zip_fields("items", LINE_FIELDS))


def slim_bills(bills: DataFrame) -> DataFrame:
    purchases = F.struct(
        zip_fields("purchases.items", LINE_FIELDS).alias("items"),
        zip_fields("purchases.categories", CATEGORY_FIELDS).alias("categories"),
    )
    return bills.withColumn("purchases", F.when(F.col("purchases").isNotNull(), purchases))


def invoice_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Every landed invoice copy, line arrays narrowed."""
    return slim_invoices(landed.read_invoices(spark, tables))


def bill_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Every landed bill copy, line arrays narrowed."""
    return slim_bills(landed.read_bills(spark, tables))


def current_invoices(spark: SparkSession, tables: str) -> DataFrame:
    """Latest-fetched copy of every invoice."""
    return latest_copy(invoice_rows(spark, tables))


def current_bills(spark: SparkSession, tables: str) -> DataFrame:
    """Latest-fetched copy of every bill."""
    return latest_copy(bill_rows(spark, tables))


def current_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Latest-fetched copy of every catalog item."""
    return latest_copy(landed.read_products(spark, tables))


def sold_invoices(spark: SparkSession, tables: str) -> DataFrame:
    """Current invoices that count as sales: status neither 'void' nor 'draft'."""
    return current_invoices(spark, tables).where(~F.col("status").isin("void", "draft"))


def purchase_bills(spark: SparkSession, tables: str) -> DataFrame:
    """Current bills of type exactly 'bill' whose status is not 'void'."""
    return current_bills(spark, tables).where(
        (F.col("type") == "bill") & (F.col("status") != "void"))


def loaded_invoices(spark: SparkSession, tables: str) -> DataFrame:
    """The invoice copies the sales load stores: the earliest copy per id."""
    return earliest_copy(invoice_rows(spark, tables))


def loaded_bills(spark: SparkSession, tables: str) -> DataFrame:
    """The bill copies the purchase load stores: type exactly 'bill', earliest copy per id."""
    return earliest_copy(bill_rows(spark, tables).where(F.col("type") == "bill"))


def sales_line_table(spark: SparkSession, tables: str) -> DataFrame:
    """The sales line table built from the landed invoices (not yet stored)."""
    return sales_line_rows(loaded_invoices(spark, tables))


def purchase_line_table(spark: SparkSession, tables: str) -> DataFrame:
    """The purchase line table built from the landed bills (not yet stored)."""
    return purchase_line_rows(loaded_bills(spark, tables))


def in_id_ranges(documents: DataFrame) -> DataFrame:
    """``documents`` with ``doc_id``, shuffled once into ranges of it.

    Choosing one copy per id and writing lines in id order both find the rows in place.
    """
    return landed.with_doc_id(documents).repartitionByRange("doc_id")


def array_total(array: str | Column, field: str) -> Column:
    """Sum of ``field`` over an array of structs, nulls skipped; 0 for a null or empty array."""
    arr = F.col(array) if isinstance(array, str) else array
    zero = F.lit(0).cast("decimal(38,4)")
    summed = F.aggregate(arr, zero, lambda acc, x: acc + F.coalesce(x.getField(field), F.lit(0)))
    return F.coalesce(summed, zero)


def values_total(values: str | Column) -> Column:
    """Sum of an array of numbers, nulls skipped; 0 for a null or empty array.

    Given a field path such as ``items.total``, only that nested field is read
    from Parquet.
    """
    arr = F.col(values) if isinstance(values, str) else values
    zero = F.lit(0).cast("decimal(38,4)")
    summed = F.aggregate(arr, zero, lambda acc, x: acc + F.coalesce(x, F.lit(0)))
    return F.coalesce(summed, zero)


def array_count(array: str | Column) -> Column:
    """Number of elements, 0 for a null array."""
    arr = F.col(array) if isinstance(array, str) else array
    return F.coalesce(F.array_size(arr), F.lit(0))


# Reference SQL (DuckDB dialect) for the document views above, over views named
# invoices, bills and products.  Queries' reference SQL starts with
# ``WITH {DOCUMENT_VIEWS_SQL}`` and checks the Spark plans independently.
DOCUMENT_VIEWS_SQL = """
cur_inv AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, CAST(id AS BIGINT) AS doc_id,
           row_number() OVER (PARTITION BY CAST(id AS BIGINT) ORDER BY fetched_at DESC) AS rn
    FROM invoices) WHERE rn = 1),
first_inv AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, CAST(id AS BIGINT) AS doc_id,
           row_number() OVER (PARTITION BY CAST(id AS BIGINT) ORDER BY fetched_at) AS rn
    FROM invoices) WHERE rn = 1),
cur_bill AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, CAST(id AS BIGINT) AS doc_id,
           row_number() OVER (PARTITION BY CAST(id AS BIGINT) ORDER BY fetched_at DESC) AS rn
    FROM bills) WHERE rn = 1),
first_bill AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, CAST(id AS BIGINT) AS doc_id,
           row_number() OVER (PARTITION BY CAST(id AS BIGINT) ORDER BY fetched_at) AS rn
    FROM bills WHERE type = 'bill') WHERE rn = 1),
cur_prod AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, CAST(id AS BIGINT) AS doc_id,
           row_number() OVER (PARTITION BY CAST(id AS BIGINT) ORDER BY fetched_at DESC) AS rn
    FROM products) WHERE rn = 1),
sold AS (SELECT * FROM cur_inv WHERE status NOT IN ('void', 'draft')),
sold_lines AS (
  SELECT doc_id, date, client, generate_subscripts(items, 1) - 1 AS line_no,
         unnest(items) AS l FROM sold),
bought_lines AS (
  SELECT doc_id, date, provider, generate_subscripts(purchases.items, 1) - 1 AS line_no,
         unnest(purchases.items) AS l
  FROM cur_bill WHERE type = 'bill' AND status <> 'void'),
plines AS (
  SELECT doc_id, generate_subscripts(purchases.items, 1) - 1 AS line_no, date AS fecha,
         total AS totalFact, provider.name AS proveedor, unnest(purchases.items) AS l
  FROM first_bill),
purchase_lines AS (
  SELECT doc_id, CAST(line_no AS INTEGER) AS line_no, CAST(l.id AS BIGINT) AS id, fecha,
         l.name AS nombre, l.quantity AS cantidad, l.price AS precio, l.total AS total,
         totalFact, proveedor FROM plines)
"""


def trunc_quotient_sql(amount: str, quantity: str) -> str:
    """Reference SQL for ``trunc_quotient``: exact integer division of 1e-4 units."""
    return (f"(CAST({amount} * 10000 AS HUGEINT) // "
            f"NULLIF(CAST({quantity} * 10000 AS HUGEINT), 0))")
