"""Flattening documents into line tables.

One output row per element of a document's line array, with the header fields
repeated and the array position kept as ``line_no``.  A document with a null
or empty array yields no rows (``posexplode``, not its ``_outer`` form).  The
projection keeps only the fields the line table needs, so the long free-text
fields of a document are never carried past the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendero.functions.labels import DEFAULT_SELLER, seller_or_default
from tendero.sources.landed import integer_id, with_doc_id


def _ensure_doc_id(docs: DataFrame) -> DataFrame:
    return docs if "doc_id" in docs.columns else with_doc_id(docs)


def sales_line_rows(invoices: DataFrame, default_seller: str = DEFAULT_SELLER,
                    extra: tuple[str, ...] = ()) -> DataFrame:
    """Invoice documents to sales lines: one row per element of ``items``.

    ``id`` is the invoice id; ``totalFact`` repeats the amount paid on every
    line; ``vendedor`` falls back to ``default_seller`` when the seller is null.
    ``extra`` names header columns to carry along (such as ``status``).
    """
    docs = _ensure_doc_id(invoices)
    header = [
        F.col("doc_id"),
        F.col("date").alias("fecha"),
        F.col("datetime").alias("hora"),
        F.col("client.name").alias("cliente"),
        F.col("totalPaid").alias("totalFact"),
        F.col("paymentMethod").alias("metodo"),
        seller_or_default("seller", default_seller).alias("vendedor"),
        *[F.col(c) for c in extra],
    ]
    exploded = docs.select(*header, F.posexplode("items").alias("line_no", "line"))
    return exploded.select(
        "doc_id",
        F.col("line_no").cast("int").alias("line_no"),
        F.col("doc_id").alias("id"),
        "fecha",
        "hora",
        F.col("line.name").alias("nombre"),
        F.col("line.price").alias("precio"),
        F.col("line.quantity").alias("cantidad"),
        F.col("line.total").alias("total"),
        "cliente",
        "totalFact",
        "metodo",
        "vendedor",
        *extra,
    )


def purchase_line_rows(bills: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Bill documents to purchase lines: one row per element of ``purchases.items``.

    Expense lines (``purchases.categories``) are not product purchases and are
    ignored.  ``id`` is the purchased item's id; ``totalFact`` repeats the bill
    total on every line.
    """
    docs = _ensure_doc_id(bills)
    header = [
        F.col("doc_id"),
        F.col("date").alias("fecha"),
        F.col("total").alias("totalFact"),
        F.col("provider.name").alias("proveedor"),
        *[F.col(c) for c in extra],
    ]
    exploded = docs.select(*header, F.posexplode("purchases.items").alias("line_no", "line"))
    return exploded.select(
        "doc_id",
        F.col("line_no").cast("int").alias("line_no"),
        integer_id(F.col("line.id")).alias("id"),
        "fecha",
        F.col("line.name").alias("nombre"),
        F.col("line.quantity").alias("cantidad"),
        F.col("line.price").alias("precio"),
        F.col("line.total").alias("total"),
        "totalFact",
        "proveedor",
        *extra,
    )


def line_elements(docs: DataFrame, array: str, header: tuple[str, ...] = ()) -> DataFrame:
    """Generic flattening: doc_id, line_no, the header columns and the line's fields."""
    exploded = docs.select("doc_id", *header, F.posexplode(array).alias("line_no", "line"))
    return exploded.select(
        "doc_id", F.col("line_no").cast("int").alias("line_no"), *header,
        F.col("line.id").alias("product_id"),
        F.col("line.name").alias("name"),
        F.col("line.price").alias("price"),
        F.col("line.discount").alias("discount"),
        F.col("line.quantity").alias("quantity"),
        F.col("line.total").alias("total"),
    )
