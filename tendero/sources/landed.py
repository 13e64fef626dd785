"""Readers for the landed tables, always with a declared schema.

A tables folder holds one Parquet table per name: ``invoices``, ``bills``,
``products``, ``api_pages`` and ``catalog_pages``.  Ids arrive as numeric text; ``with_doc_id``
adds the integer form, and an id that is not an integer fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero import schemas

_TABLE_SCHEMAS = {
    "invoices": schemas.INVOICES,
    "bills": schemas.BILLS,
    "products": schemas.PRODUCTS,
    "api_pages": schemas.API_PAGES,
    "catalog_pages": schemas.CATALOG_PAGES,
}


def table_path(tables: str, name: str) -> str:
    return f"{tables.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(_TABLE_SCHEMAS[name]).parquet(table_path(tables, name))


def read_invoices(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "invoices")


def read_bills(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "bills")


def read_products(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "products")


def read_pages(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "api_pages")


def read_catalog_pages(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "catalog_pages")


def integer_id(column: str | Column) -> Column:
    """An id held as text, as an integer; a present id that is not an integer fails the job."""
    col = F.col(column) if isinstance(column, str) else column
    return F.when(col.isNotNull(), F.coalesce(
        col.try_cast("bigint"),
        F.raise_error(F.concat(F.lit("document id is not an integer: "), col)),
    ))


def with_doc_id(docs: DataFrame) -> DataFrame:
    """Add ``doc_id``, the document id as an integer."""
    return docs.withColumn("doc_id", integer_id("id"))
