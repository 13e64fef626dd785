"""Loads that ask the paged source for what they need, and streams that follow it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero import schemas
from tendero.operators.copies import earliest_page_copy
from tendero.operators.flatten import sales_line_rows
from tendero.operators.incremental import append_absent
from tendero.plans.documents import slim_invoices
from tendero.sources.api import read_api_documents, stream_api_pages
from tendero.sources.pages import check_usable, classify_pages, page_documents

#: Which run of the stream brought an invoice.
INVOICES_READ = "doc_id bigint, epoch bigint"


def needed_documents(spark: SparkSession, since: dt.date, bill_type: str = "bill",
                     **source: str | int) -> DataFrame:
    """The invoices dated from ``since`` on, and the bills of one type from then on.

    The date and the type go along with each request, so the source sends nothing else.
    ``source`` holds the options of ``sources.api``.
    """
    recent = F.col("date") >= F.lit(since)
    invoices = read_api_documents(spark, resource="invoices", **source).where(recent)
    bills = read_api_documents(spark, resource="bills", **source)
    return invoices.unionByName(bills.where(recent & (F.col("type") == bill_type)))


def answered_requests(documents: DataFrame) -> DataFrame:
    """How many documents each request brought, and the first and last of them."""
    number = F.col("id").cast("bigint")
    return documents.groupBy("resource", "start").agg(
        F.count("*").alias("documents"), F.min_by(number, "position").alias("first_id"),
        F.max_by(number, "position").alias("last_id"))


def follow_sales(spark: SparkSession, out: str, **source: str | int) -> None:
    """Append the lines of all invoices that the source has gained since the last call.

    Lines go to ``out/sales_lines``, the invoices' ids to ``out/invoices_read``, and the
    place in the source is kept in ``out/progress``.  The call after a failure repeats the
    batch that failed, appending only what is missing; newer records follow with the next.
    """
    def store(pages: DataFrame, epoch: int) -> None:
        classified = classify_pages(pages).checkpoint(eager=True)
        check_usable(classified, "invoices")
        invoices = earliest_page_copy(page_documents(classified, "invoices"))
        append_absent(spark, sales_line_rows(slim_invoices(invoices)), f"{out}/sales_lines",
                      schemas.SALES_LINES)
        read = invoices.select("doc_id", F.lit(epoch).cast("bigint").alias("epoch"))
        append_absent(spark, read, f"{out}/invoices_read", INVOICES_READ, keys=["doc_id"])

    pages = stream_api_pages(spark, resource="invoices", **source)
    (pages.writeStream.foreachBatch(store).option("checkpointLocation", f"{out}/progress")
     .trigger(availableNow=True).start().awaitTermination())
