"""Data-quality checks on the landed documents.

They surface what the loads and the cost report would otherwise absorb
silently: totals that disagree with their lines, repeated fetches, names that
match no catalog item or differ only in spelling, impossible line values, late
fetches and back-dated bills.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.functions.labels import seller_or_default
from tendero.operators.flatten import line_elements
from tendero.operators.ordering import running_max_before
from tendero.plans.documents import (
    DOCUMENT_VIEWS_SQL,
    array_total,
    bill_rows,
    current_bills,
    current_catalog,
    current_invoices,
    invoice_rows,
    loaded_invoices,
)
from tendero.plans.margins import bought_line_rows
from tendero.plans.sales import sold_line_rows
from tendero.schemas import MONEY
from tendero.sources import landed


def invoice_total_mismatches(spark: SparkSession, tables: str) -> DataFrame:
    """Current invoices whose total differs from the sum of their line totals."""
    inv = current_invoices(spark, tables).select(
        F.col("doc_id").alias("id"), "status", "total",
        array_total("items", "total").alias("lt"),
        F.coalesce(F.array_size(F.filter("items", lambda x: x.getField("total").isNull())),
                   F.lit(0)).cast("int").alias("null_totals"))
    return inv.where(F.col("total") != F.col("lt")).select(
        "id", "status", "total", F.col("lt").cast(MONEY).alias("lines_total"),
        (F.col("total") - F.col("lt")).cast(MONEY).alias("difference"), "null_totals")


def bill_total_mismatches(spark: SparkSession, tables: str) -> DataFrame:
    """Current bills whose total differs from their product plus expense lines."""
    computed = (array_total("purchases.items", "total")
                + array_total("purchases.categories", "total"))
    b = current_bills(spark, tables).select(
        F.col("doc_id").alias("id"), "type", "total", computed.alias("c"))
    return b.where(F.col("total") != F.col("c")).select(
        "id", "type", "total", F.col("c").cast(MONEY).alias("computed"),
        (F.col("total") - F.col("c")).cast(MONEY).alias("difference"))


def _content_hash(df: DataFrame) -> F.Column:
    """A 64-bit hash of every column but ``fetched_at``, nested values included.

    The row is hashed as JSON that spells out nulls, so null and empty differ.  Maps
    are written as their entries sorted by key, so equal maps hash alike.
    """
    cols = []
    for field in df.schema.fields:
        if field.name in ("fetched_at", "doc_id"):
            continue
        c = F.col(field.name)
        if field.dataType.typeName() == "map":
            c = F.array_sort(F.map_entries(c))
        cols.append(c.alias(field.name))
    return F.xxhash64(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}))


def duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """(resource, id) pairs landed more than once: rows, versions and exact repeats."""
    parts = []
    for resource in ("invoices", "bills", "products"):
        df = landed.read_table(spark, tables, resource)
        parts.append(df.select(
            F.lit(resource).alias("resource"), landed.integer_id("id").alias("id"),
            "fetched_at", _content_hash(df).alias("h")))
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    # Collapse exact repeats first; per id only its few distinct copies remain.
    copies = rows.groupBy("resource", "id", "h", "fetched_at").agg(F.count("*").alias("c"))
    per_id = copies.groupBy("resource", "id").agg(
        F.sum("c").alias("rows"),
        F.count_distinct("h").alias("versions"),
        F.count("*").alias("distinct_rows"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"))
    return per_id.where(F.col("rows") > 1).select(
        "resource", "id", F.col("rows").cast("int"), F.col("versions").cast("int"),
        (F.col("rows") - F.col("distinct_rows")).cast("int").alias("exact_repeats"),
        "first_fetched_at", "last_fetched_at")


def catalog_names(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct names of the current catalog items."""
    return current_catalog(spark, tables).select(F.col("name").alias("nombre")).distinct()


def unknown_products(spark: SparkSession, tables: str) -> DataFrame:
    """Sold or bought names that equal no current catalog name."""
    sold = sold_line_rows(spark, tables).select(F.lit("sale").alias("side"), "name",
                                                "doc_id", "date")
    bought = bought_line_rows(spark, tables).select(F.lit("purchase").alias("side"), "name",
                                                    "doc_id", "date")
    lines = sold.unionByName(bought).where(F.col("name").isNotNull()).withColumnRenamed(
        "name", "nombre")
    per_doc = lines.groupBy("side", "nombre", "doc_id").agg(
        F.count("*").alias("n"), F.min("date").alias("date"))
    per_name = per_doc.groupBy("side", "nombre").agg(
        F.sum("n").cast("bigint").alias("lines"), F.count("*").alias("documents"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    # Joined last: one row per name meets the catalog, however often it was sold.
    return per_name.join(catalog_names(spark, tables), "nombre", "left_anti").select(
        "side", "nombre", "lines", "documents", "first_date", "last_date")


def normal_name(names: F.Column) -> F.Column:
    """Unicode NFC, white space trimmed and collapsed to single spaces, full upper case.

    Spark has no NFC function, so this is a vectorised pandas function; it is
    built in a closure so that it ships to executors by value.
    """

    @F.pandas_udf("string")
    def normalise(values: pd.Series) -> pd.Series:
        return values.map(lambda s: None if s is None
                          else " ".join(unicodedata.normalize("NFC", s).split()).upper())

    return normalise(names)


def name_spellings(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct non-null names over every catalog row and every invoice and bill line.

    Columns: ``spelling`` and ``in_catalog``.
    """
    cat = landed.read_products(spark, tables).select(
        F.col("name").alias("spelling"), F.lit(True).alias("in_catalog"))
    inv = invoice_rows(spark, tables).select(
        F.explode(F.col("items.name")).alias("spelling"), F.lit(False).alias("in_catalog"))
    bil = bill_rows(spark, tables).select(
        F.explode(F.col("purchases.items.name")).alias("spelling"),
        F.lit(False).alias("in_catalog"))
    return cat.unionByName(inv).unionByName(bil).where(F.col("spelling").isNotNull()).groupBy(
        "spelling").agg(F.max("in_catalog").alias("in_catalog"))


def name_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Normal forms shared by two or more distinct spellings of a product name.

    The normal form is computed once per distinct spelling, a small set next to
    the lines, in a vectorised pandas function (Spark has no NFC function).
    """
    spellings = name_spellings(spark, tables).withColumn("norm_name", normal_name("spelling"))
    g = spellings.groupBy("norm_name").agg(
        F.count("*").cast("int").alias("variants"),
        F.array_sort(F.collect_list("spelling")).alias("spellings"),
        F.max("in_catalog").alias("in_catalog"))
    return g.where(F.col("variants") >= 2)


def suspicious_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Current sale and purchase lines failing a sanity rule, with the first rule failed."""
    sale = line_elements(current_invoices(spark, tables), "items").withColumn(
        "side", F.lit("sale"))
    purchase = line_elements(current_bills(spark, tables), "purchases.items").withColumn(
        "side", F.lit("purchase"))
    lines = sale.unionByName(purchase)
    expected = F.col("price") * F.col("quantity") * (
        F.lit(1) - F.coalesce(F.col("discount"), F.lit(0)) / F.lit(100))
    reason = (
        F.when(F.col("name").isNull(), "no_name")
        .when(F.col("quantity").isNull() | (F.col("quantity") <= 0), "quantity")
        .when(F.col("price").isNull(), "price")
        .when(F.col("total").isNull(), "total_missing")
        .when(F.abs(F.col("total") - expected) > 1, "total_mismatch"))
    return lines.select("side", "doc_id", "line_no", F.col("name").alias("nombre"),
                        reason.alias("reason")).where(F.col("reason").isNotNull())


def late_documents(spark: SparkSession, tables: str, max_days: int = 7) -> DataFrame:
    """Documents first fetched more than ``max_days`` days after their date."""
    parts = []
    for resource in ("invoices", "bills"):
        df = landed.read_table(spark, tables, resource)
        first = df.groupBy(landed.integer_id("id").alias("id")).agg(
            F.min("fetched_at").alias("first_fetched_at"),
            F.min_by("date", "fetched_at").alias("date"))
        parts.append(first.withColumn("resource", F.lit(resource)))
    docs = parts[0].unionByName(parts[1])
    lag = F.datediff(F.to_date("first_fetched_at"), F.col("date"))
    return docs.select("resource", "id", "date", "first_fetched_at",
                       lag.cast("int").alias("lag_days")).where(F.col("lag_days") > max_days)


def back_dated_bills(spark: SparkSession, tables: str) -> DataFrame:
    """Current bills dated before the latest date of any bill with a smaller id."""
    bills = current_bills(spark, tables).select(F.col("doc_id").alias("id"), "date")
    prior = running_max_before(bills, "id", "date")
    late = prior.where(F.col("date") < F.col("prior_max"))
    return late.select("id", "date", F.col("prior_max").alias("prior_max_date"),
                       F.datediff("prior_max", "date").cast("int").alias("days_back"))


def document_line_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Lines (and expense categories for bills) in the current copy of every document."""
    inv = current_invoices(spark, tables).select(
        F.lit("invoices").alias("resource"), F.col("doc_id").alias("id"),
        F.array_size("items").cast("int").alias("lines"), F.lit(None).cast("int").alias("categories"))
    bil = current_bills(spark, tables).select(
        F.lit("bills").alias("resource"), F.col("doc_id").alias("id"),
        F.array_size("purchases.items").cast("int").alias("lines"),
        F.array_size("purchases.categories").cast("int").alias("categories"))
    return inv.unionByName(bil)


def boundary_documents(spark: SparkSession, tables: str) -> DataFrame:
    """First and last document by id and by date, per resource."""
    parts = []
    for resource, docs in (("invoices", current_invoices(spark, tables)),
                           ("bills", current_bills(spark, tables))):
        g = docs.agg(
            F.min(F.struct("doc_id", "date")).alias("first_by_id"),
            F.max(F.struct("doc_id", "date")).alias("last_by_id"),
            F.min(F.struct("date", "doc_id")).alias("first_by_date"),
            F.max(F.struct("date", "doc_id")).alias("last_by_date"))
        for which in ("first_by_id", "last_by_id", "first_by_date", "last_by_date"):
            parts.append(g.select(F.lit(resource).alias("resource"), F.lit(which).alias("which"),
                                  F.col(f"{which}.doc_id").alias("id"),
                                  F.col(f"{which}.date").alias("date")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def clean_invoices(spark: SparkSession, tables: str) -> DataFrame:
    """Invoices reduced to the fields the sales load keeps, one row per id (earliest copy)."""
    inv = loaded_invoices(spark, tables)
    lines = F.transform("items", lambda x: F.struct(
        x.getField("name").alias("name"), x.getField("price").alias("price"),
        x.getField("quantity").alias("quantity"), x.getField("total").alias("total")))
    return inv.select(
        F.col("doc_id").alias("id"), F.col("date").alias("fecha"),
        F.col("datetime").alias("hora"), F.col("client.name").alias("cliente"),
        seller_or_default("seller").alias("vendedor"),
        F.col("totalPaid").alias("totalFact"), F.col("paymentMethod").alias("metodo"),
        "status", lines.alias("lines"), F.array_size("items").cast("int").alias("line_count"))


# Reference SQL (DuckDB) for the checks above.
INVOICE_TOTAL_MISMATCHES_SQL = f"""
WITH {DOCUMENT_VIEWS_SQL},
c AS (SELECT doc_id AS id, status, total,
             coalesce(list_sum([coalesce(x.total, 0) for x in items]), 0) AS lt,
             coalesce(len([x for x in items if x.total IS NULL]), 0) AS null_totals
      FROM cur_inv)
SELECT id, status, total, CAST(lt AS DECIMAL(18,4)) AS lines_total,
       CAST(total - lt AS DECIMAL(18,4)) AS difference, CAST(null_totals AS INTEGER) AS null_totals
FROM c WHERE total <> lt
"""

BILL_TOTAL_MISMATCHES_SQL = f"""
WITH {DOCUMENT_VIEWS_SQL},
c AS (SELECT doc_id AS id, type, total,
             coalesce(list_sum([coalesce(x.total, 0) for x in purchases.items]), 0)
             + coalesce(list_sum([coalesce(x.total, 0) for x in purchases.categories]), 0) AS c
      FROM cur_bill)
SELECT id, type, total, CAST(c AS DECIMAL(18,4)) AS computed,
       CAST(total - c AS DECIMAL(18,4)) AS difference
FROM c WHERE total <> c
"""

DOCUMENT_LINE_COUNTS_SQL = f"""
WITH {DOCUMENT_VIEWS_SQL}
SELECT 'invoices' AS resource, doc_id AS id, CAST(len(items) AS INTEGER) AS lines,
       CAST(NULL AS INTEGER) AS categories FROM cur_inv
UNION ALL
SELECT 'bills', doc_id, CAST(len(purchases.items) AS INTEGER),
       CAST(len(purchases.categories) AS INTEGER) FROM cur_bill
"""

SUSPICIOUS_LINES_SQL = f"""
WITH {DOCUMENT_VIEWS_SQL},
l AS (SELECT 'sale' AS side, doc_id, generate_subscripts(items, 1) - 1 AS line_no,
             unnest(items) AS l FROM cur_inv
      UNION ALL
      SELECT 'purchase', doc_id, generate_subscripts(purchases.items, 1) - 1,
             unnest(purchases.items) FROM cur_bill),
r AS (SELECT side, doc_id, CAST(line_no AS INTEGER) AS line_no, l.name AS nombre,
        CASE WHEN l.name IS NULL THEN 'no_name'
             WHEN l.quantity IS NULL OR l.quantity <= 0 THEN 'quantity'
             WHEN l.price IS NULL THEN 'price'
             WHEN l.total IS NULL THEN 'total_missing'
             WHEN abs(l.total - l.price * l.quantity * (1 - coalesce(l.discount, 0) / 100)) > 1
               THEN 'total_mismatch' END AS reason
      FROM l)
SELECT * FROM r WHERE reason IS NOT NULL
"""

LATE_DOCUMENTS_SQL = """
WITH d AS (
  SELECT 'invoices' AS resource, CAST(id AS BIGINT) AS id, min(fetched_at) AS f,
         arg_min(date, fetched_at) AS date FROM invoices GROUP BY 2
  UNION ALL
  SELECT 'bills', CAST(id AS BIGINT), min(fetched_at), arg_min(date, fetched_at)
  FROM bills GROUP BY 2)
SELECT resource, id, date, f AS first_fetched_at,
       CAST(date_diff('day', date, CAST(f AS DATE)) AS INTEGER) AS lag_days
FROM d WHERE date_diff('day', date, CAST(f AS DATE)) > 7
"""

BACK_DATED_BILLS_SQL = f"""
WITH {DOCUMENT_VIEWS_SQL},
p AS (SELECT doc_id AS id, date,
             max(date) OVER (ORDER BY doc_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS prior_max_date FROM cur_bill)
SELECT id, date, prior_max_date,
       CAST(date_diff('day', date, prior_max_date) AS INTEGER) AS days_back
FROM p WHERE date < prior_max_date
"""

UNKNOWN_PRODUCTS_SQL = f"""
WITH {DOCUMENT_VIEWS_SQL},
l AS (SELECT 'sale' AS side, l.name AS nombre, doc_id, date FROM sold_lines
      UNION ALL
      SELECT 'purchase', l.name, doc_id, date FROM bought_lines),
u AS (SELECT * FROM l WHERE nombre IS NOT NULL
        AND nombre NOT IN (SELECT name FROM cur_prod WHERE name IS NOT NULL))
SELECT side, nombre, count(*) AS lines, count(DISTINCT doc_id) AS documents,
       min(date) AS first_date, max(date) AS last_date FROM u GROUP BY ALL
"""

CLEAN_INVOICES_SQL = f"""
WITH {DOCUMENT_VIEWS_SQL}
SELECT doc_id AS id, date AS fecha, datetime AS hora, client.name AS cliente,
       CASE WHEN seller IS NULL THEN 'No se ha registrado un vendedor' ELSE seller.name END
         AS vendedor,
       totalPaid AS totalFact, paymentMethod AS metodo, status,
       [{{'name': x.name, 'price': x.price, 'quantity': x.quantity, 'total': x.total}}
        for x in items] AS lines,
       CAST(len(items) AS INTEGER) AS line_count
FROM first_inv
"""

BOUNDARY_DOCUMENTS_SQL = f"""
WITH {DOCUMENT_VIEWS_SQL},
d AS (SELECT 'invoices' AS resource, doc_id, date FROM cur_inv
      UNION ALL SELECT 'bills', doc_id, date FROM cur_bill),
b AS (SELECT resource, min(doc_id) AS a, max(doc_id) AS z,
             arg_min(doc_id, (date, doc_id)) AS fd, arg_max(doc_id, (date, doc_id)) AS ld
      FROM d GROUP BY resource),
w AS (SELECT resource, 'first_by_id' AS which, a AS id FROM b
      UNION ALL SELECT resource, 'last_by_id', z FROM b
      UNION ALL SELECT resource, 'first_by_date', fd FROM b
      UNION ALL SELECT resource, 'last_by_date', ld FROM b)
SELECT w.resource, w.which, w.id, d.date FROM w JOIN d ON d.resource = w.resource AND d.doc_id = w.id
"""

DUPLICATE_DOCUMENTS_SQL = """
WITH r AS (
  SELECT 'invoices' AS resource, CAST(id AS BIGINT) AS id, count(*) AS n,
         min(fetched_at) AS lo, max(fetched_at) AS hi FROM invoices GROUP BY ALL
  UNION ALL
  SELECT 'bills', CAST(id AS BIGINT), count(*), min(fetched_at), max(fetched_at)
  FROM bills GROUP BY ALL
  UNION ALL
  SELECT 'products', CAST(id AS BIGINT), count(*), min(fetched_at), max(fetched_at)
  FROM products GROUP BY ALL),
v AS (
  SELECT 'invoices' AS resource, CAST(id AS BIGINT) AS id, count(*) AS versions
  FROM (SELECT DISTINCT * EXCLUDE (fetched_at) FROM invoices) GROUP BY ALL
  UNION ALL
  SELECT 'bills', CAST(id AS BIGINT), count(*)
  FROM (SELECT DISTINCT * EXCLUDE (fetched_at) FROM bills) GROUP BY ALL
  UNION ALL
  SELECT 'products', CAST(id AS BIGINT), count(*)
  FROM (SELECT DISTINCT * EXCLUDE (fetched_at) FROM products) GROUP BY ALL),
d AS (
  SELECT 'invoices' AS resource, CAST(id AS BIGINT) AS id, count(*) AS distinct_rows
  FROM (SELECT DISTINCT * FROM invoices) GROUP BY ALL
  UNION ALL
  SELECT 'bills', CAST(id AS BIGINT), count(*) FROM (SELECT DISTINCT * FROM bills) GROUP BY ALL
  UNION ALL
  SELECT 'products', CAST(id AS BIGINT), count(*)
  FROM (SELECT DISTINCT * FROM products) GROUP BY ALL)
SELECT r.resource, r.id, CAST(n AS INTEGER) AS rows, CAST(versions AS INTEGER) AS versions,
       CAST(n - distinct_rows AS INTEGER) AS exact_repeats,
       lo AS first_fetched_at, hi AS last_fetched_at
FROM r JOIN v USING (resource, id) JOIN d USING (resource, id) WHERE n > 1
"""

NAME_VARIANTS_SQL = """
WITH s AS (
  SELECT name AS spelling, true AS in_catalog FROM products
  UNION ALL SELECT unnest(items).name, false FROM invoices
  UNION ALL SELECT unnest(purchases.items).name, false FROM bills),
d AS (SELECT spelling, bool_or(in_catalog) AS in_catalog FROM s
      WHERE spelling IS NOT NULL GROUP BY 1),
n AS (SELECT *, upper(trim(regexp_replace(nfc_normalize(spelling), '\\s+', ' ', 'g')))
                AS norm_name FROM d)
SELECT norm_name, CAST(count(*) AS INTEGER) AS variants, list_sort(list(spelling)) AS spellings,
       bool_or(in_catalog) AS in_catalog
FROM n GROUP BY 1 HAVING count(*) >= 2
"""
