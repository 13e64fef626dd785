"""Full loads of the line tables and their CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero import schemas
from tendero.operators.copies import earliest_copy
from tendero.operators.flatten import purchase_line_rows, sales_line_rows
from tendero.plans.documents import (
    DOCUMENT_VIEWS_SQL,
    bill_rows,
    in_id_ranges,
    invoice_rows,
    sales_line_table,
)
from tendero.session import work_dir
from tendero.sources.stored import (
    export_csv,
    import_csv,
    read_line_table,
    write_ranged_lines,
)


def store_sales_lines(spark: SparkSession, tables: str, table_path: str,
                      csv_path: str | None = None) -> DataFrame:
    """Build the sales line table from landed invoices, store it, optionally export CSV."""
    first = earliest_copy(in_id_ranges(invoice_rows(spark, tables)))
    write_ranged_lines(sales_line_rows(first), table_path)
    stored = read_line_table(spark, table_path, schemas.SALES_LINES)
    if csv_path:
        export_csv(stored, csv_path, schemas.SALES_EXPORT_COLUMNS)
    return stored


def store_purchase_lines(spark: SparkSession, tables: str, table_path: str,
                         csv_path: str | None = None) -> DataFrame:
    """Build the purchase line table from landed bills, store it, optionally export CSV."""
    bills = bill_rows(spark, tables).where(F.col("type") == "bill")
    write_ranged_lines(purchase_line_rows(earliest_copy(in_id_ranges(bills))), table_path)
    stored = read_line_table(spark, table_path, schemas.PURCHASE_LINES)
    if csv_path:
        export_csv(stored, csv_path, schemas.PURCHASE_EXPORT_COLUMNS)
    return stored


def sales_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Sales line table: one row per line of the earliest copy of each invoice.

    Stored as Parquet keyed by (doc_id, line_no) in a fresh folder of the
    shared work area, exported as CSV beside it, and read back.
    """
    out = work_dir(spark, "sales_lines")
    return store_sales_lines(spark, tables, f"{out}/table", f"{out}/csv")


def purchase_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Purchase line table: one row per product line of each 'bill' (earliest copy)."""
    out = work_dir(spark, "purchase_lines")
    return store_purchase_lines(spark, tables, f"{out}/table", f"{out}/csv")


def csv_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    """Export the sales lines as CSV in the downstream layout and read them back."""
    out = work_dir(spark, "csv_roundtrip")
    export_csv(sales_line_table(spark, tables), out, schemas.SALES_EXPORT_COLUMNS)
    return import_csv(spark, out, schemas.export_schema(
        schemas.SALES_LINES, schemas.SALES_EXPORT_COLUMNS))


# Reference SQL: the line tables as direct unnests of the earliest copies.
SALES_LINES_SQL = f"""
WITH {DOCUMENT_VIEWS_SQL},
x AS (SELECT doc_id, generate_subscripts(items, 1) - 1 AS line_no, date, datetime,
             client, totalPaid, paymentMethod, seller, unnest(items) AS l FROM first_inv)
SELECT doc_id, CAST(line_no AS INTEGER) AS line_no, doc_id AS id, date AS fecha,
       datetime AS hora, l.name AS nombre, l.price AS precio, l.quantity AS cantidad,
       l.total AS total, client.name AS cliente, totalPaid AS totalFact,
       paymentMethod AS metodo,
       CASE WHEN seller IS NULL THEN 'No se ha registrado un vendedor' ELSE seller.name END
         AS vendedor
FROM x
"""

PURCHASE_LINES_SQL = f"""
WITH {DOCUMENT_VIEWS_SQL}
SELECT * FROM purchase_lines
"""
