"""Incremental loads from the API page log, merges of edited documents, and
the scheduled daily refresh.

Every load here is safe to rerun: appends add only (doc_id, line_no) keys not
stored yet, merges keep the stored version on ties, and the catalog increment
adds only ids it does not hold.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero import schemas
from tendero.functions.catalog import product_family, stock_on_hand, stock_start_date
from tendero.operators.copies import earliest_page_copy, latest_copy
from tendero.operators.flatten import purchase_line_rows, sales_line_rows
from tendero.operators.incremental import append_absent, merge_by_document, merged_lines
from tendero.plans.costs import cost_report, join_purchase_stats
from tendero.plans.documents import purchase_line_table, slim_bills, slim_invoices
from tendero.plans.loads import store_purchase_lines, store_sales_lines
from tendero.session import work_dir
from tendero.sources import landed
from tendero.sources.pages import (
    check_usable,
    classify_pages,
    page_document_dates,
    page_documents,
    source_totals,
)
from tendero.sources.stored import (
    export_csv,
    read_line_table,
    read_line_table_or_none,
    write_line_table,
)

log = logging.getLogger(__name__)

RUN_DATE = dt.date(2024, 7, 1)
LOOKBACK_DAYS = 3


def _classified(pages: DataFrame, resource: str) -> DataFrame:
    return classify_pages(pages.where(F.col("resource") == resource)).checkpoint(eager=True)


def load_sales_increment(spark: SparkSession, pages: DataFrame, table: str,
                         as_of: dt.date = RUN_DATE, lookback: int = LOOKBACK_DAYS,
                         start: dt.date | None = None) -> int:
    """Append the lines of invoices new since the stored table's last id.

    New invoices have mark < id <= end, where mark is the largest stored
    doc_id and end the largest page invoice id dated on or after
    ``as_of - lookback``; each is taken from its earliest page copy.  A first
    load begins at the smallest id dated on or after ``start``, if given, and
    creates the table even if there is nothing to load.  Returns the number of
    lines appended (0 for an empty window).
    """
    classified = _classified(pages, "invoices")
    check_usable(classified, "invoices")
    docs = page_documents(classified, "invoices")
    stored = read_line_table_or_none(spark, table, schemas.SALES_LINES)
    mark = None if stored is None else stored.agg(F.max("doc_id")).collect()[0][0]
    first, end = page_document_dates(classified, "invoices").agg(
        F.min(F.when(F.col("date") >= F.lit(start), F.col("doc_id"))),
        F.max(F.when(F.col("date") >= F.date_sub(F.lit(as_of), lookback), F.col("doc_id")))
    ).collect()[0]
    if stored is None:
        write_line_table(spark.createDataFrame([], schemas.SALES_LINES), table)
    if end is None:
        return 0
    window = docs.where(F.col("doc_id") <= end)
    if mark is not None:
        window = window.where(F.col("doc_id") > mark)
    elif start is not None:
        window = window.where(F.col("doc_id") >= first)
    lines = sales_line_rows(earliest_page_copy(slim_invoices(window)))
    return append_absent(spark, lines, table, schemas.SALES_LINES)


def load_purchase_increment(spark: SparkSession, pages: DataFrame, table: str) -> int:
    """Append purchase lines of every 'bill' on the bill pages not stored yet.

    Bills arrive back-dated and are paged by date, so no id bound applies:
    every page bill is considered, each from its earliest page copy, and the
    anti-join on (doc_id, line_no) keeps the append rerun-safe.
    """
    classified = _classified(pages, "bills")
    check_usable(classified, "bills")
    totals = source_totals(classified)
    latest_total = totals.agg(F.max_by("total", "fetched_at")).collect()[0][0]
    log.info("bill collection size from the count probe: %s", latest_total)
    docs = page_documents(classified, "bills").where(F.col("type") == "bill")
    lines = purchase_line_rows(earliest_page_copy(slim_bills(docs)))
    return append_absent(spark, lines, table, schemas.PURCHASE_LINES)


def sales_lines_increment(spark: SparkSession, tables: str) -> DataFrame:
    """The sales line table after one incremental load from the page log."""
    out = work_dir(spark, "sales_lines_increment")
    store_sales_lines(spark, tables, f"{out}/table")
    load_sales_increment(spark, landed.read_pages(spark, tables), f"{out}/table")
    return read_line_table(spark, f"{out}/table", schemas.SALES_LINES)


def sales_first_load(spark: SparkSession, tables: str,
                     start: dt.date = dt.date(2024, 6, 10)) -> DataFrame:
    """The sales line table that a first load creates, from invoices since ``start`` on."""
    table = work_dir(spark, "sales_first_load")
    load_sales_increment(spark, landed.read_pages(spark, tables), table, start=start)
    return read_line_table(spark, table, schemas.SALES_LINES)


def purchase_lines_increment(spark: SparkSession, tables: str) -> DataFrame:
    """The purchase line table after one incremental load from the page log."""
    out = work_dir(spark, "purchase_lines_increment")
    store_purchase_lines(spark, tables, f"{out}/table")
    load_purchase_increment(spark, landed.read_pages(spark, tables), f"{out}/table")
    return read_line_table(spark, f"{out}/table", schemas.PURCHASE_LINES)


# Winning version: latest fetch, then a page copy over a table row, then the larger page.
def _version_order() -> tuple:
    return F.col("fetched_at").desc(), F.col("src").desc(), F.col("page_id").desc()


def invoice_candidates(spark: SparkSession, tables: str, pages: DataFrame) -> DataFrame:
    """Every invoice version: landed table rows (src 0) and usable page documents (src 1)."""
    table_rows = landed.with_doc_id(slim_invoices(landed.read_invoices(spark, tables))).select(
        "*", F.lit(0).alias("src"), F.lit(None).cast("bigint").alias("page_id"))
    pages = pages.where(F.col("resource") == "invoices")
    page_rows = slim_invoices(page_documents(classify_pages(pages), "invoices")).withColumn(
        "src", F.lit(1))
    cols = [*[f.name for f in schemas.struct_of(schemas.INVOICE_FIELDS).fields],
            "doc_id", "fetched_at", "src", "page_id"]
    return table_rows.select(*cols).unionByName(page_rows.select(*cols))


def bill_candidates(spark: SparkSession, tables: str, pages: DataFrame) -> DataFrame:
    """Every bill version: landed table rows (src 0) and usable page documents (src 1)."""
    table_rows = landed.with_doc_id(slim_bills(landed.read_bills(spark, tables))).select(
        "*", F.lit(0).alias("src"), F.lit(None).cast("bigint").alias("page_id"))
    pages = pages.where(F.col("resource") == "bills")
    page_rows = slim_bills(page_documents(classify_pages(pages), "bills")).withColumn(
        "src", F.lit(1))
    cols = [*[f.name for f in schemas.struct_of(schemas.BILL_FIELDS).fields],
            "doc_id", "fetched_at", "src", "page_id"]
    return table_rows.select(*cols).unionByName(page_rows.select(*cols))


SALES_UPSERT = f"{schemas.SALES_LINES}, status string, fetched_at timestamp_ntz"
PURCHASE_UPSERT = f"{schemas.PURCHASE_LINES}, status string, fetched_at timestamp_ntz"


def _sales_upsert_lines(docs: DataFrame) -> DataFrame:
    return sales_line_rows(docs, extra=("status", "fetched_at"))


def _purchase_upsert_lines(docs: DataFrame) -> DataFrame:
    # A winning version of another type has no purchase lines.
    return purchase_line_rows(docs.where(F.col("type") == "bill"),
                              extra=("status", "fetched_at"))


def merge_invoices(spark: SparkSession, candidates: DataFrame, out: str) -> DataFrame:
    merge_by_document(spark, f"{out}/lines", f"{out}/versions", candidates, _version_order(),
                      _sales_upsert_lines, SALES_UPSERT)
    return merged_lines(read_line_table(spark, f"{out}/lines", SALES_UPSERT))


def merge_bills(spark: SparkSession, candidates: DataFrame, out: str) -> DataFrame:
    merge_by_document(spark, f"{out}/lines", f"{out}/versions", candidates, _version_order(),
                      _purchase_upsert_lines, PURCHASE_UPSERT)
    return merged_lines(read_line_table(spark, f"{out}/lines", PURCHASE_UPSERT))


def sales_lines_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Sales lines equal to the latest version of every invoice (table rows and pages)."""
    cands = invoice_candidates(spark, tables, landed.read_pages(spark, tables))
    return merge_invoices(spark, cands, work_dir(spark, "sales_lines_upsert"))


def purchase_lines_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Purchase lines equal to the latest version of every bill (table rows and pages)."""
    cands = bill_candidates(spark, tables, landed.read_pages(spark, tables))
    return merge_bills(spark, cands, work_dir(spark, "purchase_lines_upsert"))


CATALOG = ("id bigint, nombre string, tipo string, stock decimal(18,4), fecha_inicial date, "
           "familia string, fetched_at timestamp_ntz, nuevo boolean")


def _catalog_rows(items: DataFrame, new: bool) -> DataFrame:
    return items.select(
        F.col("doc_id").alias("id"), F.col("name").alias("nombre"), F.col("type").alias("tipo"),
        stock_on_hand("inventory").alias("stock"),
        stock_start_date("inventory").alias("fecha_inicial"),
        product_family("customFields").alias("familia"), "fetched_at",
        F.lit(new).alias("nuevo"))


def add_new_items(spark: SparkSession, pages: DataFrame, catalog_path: str) -> int:
    """Append items on the item pages whose id the stored catalog lacks."""
    docs = page_documents(classify_pages(pages), "items")
    stored = spark.read.schema(CATALOG).parquet(catalog_path)
    new = earliest_page_copy(docs).join(
        stored.select(F.col("id").alias("doc_id")), "doc_id", "left_anti")
    new = _catalog_rows(new, True).checkpoint(eager=True)
    added = new.count()
    if added:
        new.write.mode("append").parquet(catalog_path)
    return added


def report_from_catalog(spark: SparkSession, catalog_path: str,
                        purchase_lines: DataFrame) -> DataFrame:
    """The cost report over a stored catalog snapshot (stock, family and start
    date as stored) and the given purchase lines."""
    items = spark.read.schema(CATALOG).parquet(catalog_path).select(
        "nombre", F.col("stock").alias("cantidad_x"), "familia",
        F.col("fecha_inicial").alias("fecha-inicial"))
    return join_purchase_stats(items, purchase_lines)


def catalog_increment(spark: SparkSession, tables: str) -> DataFrame:
    """The stored catalog snapshot plus the items new on the API item pages.

    The cost report is then recomputed from the updated catalog and stored
    beside it, so new items with purchase history enter the report.
    """
    out = work_dir(spark, "catalog_increment")
    snapshot = latest_copy(landed.read_products(spark, tables))
    _catalog_rows(snapshot, False).write.mode("overwrite").parquet(f"{out}/catalog")
    added = add_new_items(spark, landed.read_pages(spark, tables), f"{out}/catalog")
    log.info("catalog increment added %d items", added)
    report = report_from_catalog(spark, f"{out}/catalog", purchase_line_table(spark, tables))
    report.write.mode("overwrite").parquet(f"{out}/product_cost_report")
    return spark.read.schema(CATALOG).parquet(f"{out}/catalog")


def _count(spark: SparkSession, path: str, ddl: str) -> int:
    df = read_line_table_or_none(spark, path, ddl)
    return 0 if df is None else df.count()


def run_daily_refresh(spark: SparkSession, tables: str, out: str,
                      as_of: dt.date = RUN_DATE) -> DataFrame:
    """Sales load, then purchase load, then cost report; stop at the first failure.

    Stored tables live in ``out`` (``sales_lines``, ``purchase_lines``,
    ``product_cost_report``); each step's outcome is appended to ``out/run_log``
    under a fresh run id, and logged.  Returns one row per step of this run.
    """
    pages = landed.read_pages(spark, tables)
    report_ddl = schemas.COST_REPORT
    run_id = uuid.uuid4().hex

    def sales_step() -> None:
        load_sales_increment(spark, pages, f"{out}/sales_lines", as_of=as_of)

    def purchase_step() -> None:
        load_purchase_increment(spark, pages, f"{out}/purchase_lines")

    def report_step() -> None:
        purchases = read_line_table(spark, f"{out}/purchase_lines", schemas.PURCHASE_LINES)
        report = cost_report(latest_copy(landed.read_products(spark, tables)), purchases)
        report = report.checkpoint(eager=True)
        report.write.mode("overwrite").parquet(f"{out}/product_cost_report")
        export_csv(report, f"{out}/product_cost_report_csv", report.columns)

    steps = (("sales_lines", sales_step, schemas.SALES_LINES),
             ("purchase_lines", purchase_step, schemas.PURCHASE_LINES),
             ("product_cost_report", report_step, report_ddl))
    rows = []
    for seq, (name, step, ddl) in enumerate(steps, start=1):
        before = _count(spark, f"{out}/{name}", ddl)
        try:
            step()
            status = "ok"
        except Exception:
            log.exception("daily refresh step %s failed", name)
            status = "failed"
        after = _count(spark, f"{out}/{name}", ddl)
        log.info("daily refresh step %d %s: %s (%d -> %d rows)", seq, name, status, before, after)
        rows.append((seq, name, before, after, status, as_of, run_id))
        if status == "failed":
            break
    result = spark.createDataFrame(
        rows, "seq int, step string, rows_before bigint, rows_after bigint, status string, "
              "run_date date, run_id string")
    result.write.mode("append").parquet(f"{out}/run_log")
    return spark.read.parquet(f"{out}/run_log").where(F.col("run_id") == F.lit(run_id)).drop(
        "run_date", "run_id")


def daily_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """One scheduled run over stored tables seeded from the landed tables."""
    out = work_dir(spark, "daily_refresh")
    store_sales_lines(spark, tables, f"{out}/sales_lines")
    store_purchase_lines(spark, tables, f"{out}/purchase_lines")
    return run_daily_refresh(spark, tables, out)
