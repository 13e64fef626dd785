"""Daily runs from fetching to loading, with a log entry for each.

A run is one date on which pages were fetched.  All runs that are due, one or a whole
backlog, are worked out together: a document belongs to the first run that brought it
with lines, so no run has to wait for the one before.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tendero import schemas
from tendero.operators.copies import pick_one
from tendero.operators.flatten import purchase_line_rows, sales_line_rows
from tendero.operators.incremental import append_absent
from tendero.plans.documents import slim_bills, slim_invoices
from tendero.plans.loads import store_purchase_lines, store_sales_lines
from tendero.session import work_dir
from tendero.sources import landed
from tendero.sources.pages import broken_pages, classify_pages, page_documents
from tendero.sources.stored import read_line_table_or_none

#: Per resource: its line table and how its documents become lines.
LINE_TABLES = {
    "invoices": ("sales_lines", schemas.SALES_LINES, sales_line_rows, slim_invoices),
    "bills": ("purchase_lines", schemas.PURCHASE_LINES, purchase_line_rows, slim_bills),
}
REQUEST = ["resource", "start", "with_metadata"]


def first_lines(documents: DataFrame, items: str) -> DataFrame:
    """Each document as the first run with lines of it had it: that run's earliest copy."""
    per_run = pick_one(documents, ["doc_id", "run_date"], [F.col("fetched_at"), F.col("page_id"),
                                                           F.col("page_pos")])
    return pick_one(per_run.where(F.size(items) > 0), ["doc_id"], [F.col("run_date")])


def run_daily_loads(spark: SparkSession, fetch: Callable[[str], DataFrame],
                    out: str) -> DataFrame:
    """Loads the pages that ``fetch(resource)`` brings into the line tables under ``out``.

    ``fetch`` is called once for invoices and once for bills; ``sources.api.read_api_pages``
    repeats failed requests after growing waits.  Only documents without a stored line are
    added, so a repeated run adds nothing.  A run with a broken page that no retry of the
    day made good loads nothing.  Requests without a good answer are appended to
    ``out/unrecovered``, and one row per run and resource to ``out/runs``; the rows of this
    call are returned.
    """
    call = uuid.uuid4().hex
    pages = fetch("invoices").where("resource = 'invoices'").unionByName(
        fetch("bills").where("resource = 'bills'"))
    classified = classify_pages(pages).withColumn("run_date", F.to_date("fetched_at")).checkpoint(
        eager=True)
    failed = broken_pages(classified).select(F.to_date("fetched_at").alias("run_date")).distinct()
    requests = classified.groupBy("run_date", *REQUEST).agg(
        F.count("*").alias("attempts"), F.count_if("usable").alias("good"))
    (requests.where("good = 0").withColumn("call", F.lit(call))
     .write.mode("append").parquet(f"{out}/unrecovered"))
    tried = requests.groupBy("run_date", "resource").agg(
        F.count("*").alias("requests"), F.sum("attempts").alias("attempts"),
        F.sum(F.col("attempts") - F.col("good")).alias("failed"),
        F.count_if(F.col("good") == 0).alias("unrecovered"))

    loaded, before = [], F.lit(None)
    sound = classified.join(failed, "run_date", "left_anti")
    for resource, (table, ddl, to_lines, slim) in LINE_TABLES.items():
        path = f"{out}/{table}"
        docs = slim(page_documents(sound, resource)).withColumn("run_date", F.to_date("fetched_at"))
        if resource == "bills":
            docs = docs.where(F.col("type") == "bill")
        stored = read_line_table_or_none(spark, path, ddl)
        held = 0 if stored is None else stored.count()
        before = F.when(F.col("resource") == resource, held).otherwise(before)
        if stored is not None:
            docs = docs.join(stored.select("doc_id").distinct(), "doc_id", "left_anti")
        items = "items" if resource == "invoices" else "purchases.items"
        lines = to_lines(first_lines(docs, items), extra=("run_date",)).checkpoint(eager=True)
        loaded.append(lines.groupBy("run_date").agg(
            F.count_distinct("doc_id").alias("new_documents"), F.count("*").alias("new_lines"))
            .withColumn("resource", F.lit(resource)))
        append_absent(spark, lines.drop("run_date"), path, ddl)

    so_far = Window.partitionBy("resource").orderBy("run_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    none = F.lit(0).cast("bigint")
    log = (tried.join(loaded[0].unionByName(loaded[1]), ["run_date", "resource"], "left")
           .join(failed.withColumn("status", F.lit("failed")), "run_date", "left"))
    log = log.select(
        "run_date", "resource", "requests", "attempts", "failed", "unrecovered",
        F.coalesce("new_documents", none).alias("new_documents"),
        F.coalesce("new_lines", none).alias("new_lines"),
        (before + F.coalesce(F.sum("new_lines").over(so_far), none)).alias("stored_lines"),
        F.coalesce("status", F.lit("ok")).alias("status"))
    log.withColumn("call", F.lit(call)).write.mode("append").parquet(f"{out}/runs")
    return spark.read.parquet(f"{out}/runs").where(F.col("call") == call).drop("call")


def daily_runs(spark: SparkSession, tables: str) -> DataFrame:
    """All runs of the page log, over line tables stored from the landed documents."""
    out = work_dir(spark, "daily_runs")
    store_sales_lines(spark, tables, f"{out}/sales_lines")
    store_purchase_lines(spark, tables, f"{out}/purchase_lines")
    pages = landed.read_pages(spark, tables)
    return run_daily_loads(spark, lambda resource: pages, out)
