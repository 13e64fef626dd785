"""Full reads of the catalog, run after run: cost reports and what changed between them.

A run is one date on which the catalog was read, page by page.  A run in which a request
never got a usable page doesn't show the whole catalog, so it gives no report and no
changes; the next sound run is compared with the last sound one.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tendero import schemas
from tendero.functions.catalog import product_family, stock_on_hand, stock_start_date
from tendero.operators.copies import pick_one
from tendero.operators.costing import purchase_stats as stats_of
from tendero.plans.increments import load_purchase_increment
from tendero.plans.loads import store_purchase_lines
from tendero.session import work_dir
from tendero.sources import landed
from tendero.sources.pages import classify_pages, page_documents
from tendero.sources.stored import CSV_WRITE_OPTIONS, read_line_table

log = logging.getLogger(__name__)

RUN_REPORT = ["run_date", "id", "nombre", "cantidad_x", "familia", "fecha_inicial", "proveedor",
              "fecha_ult_compra", "promedio", "precio_ult_compra"]


def read_runs(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The catalogs of all sound runs, and every run's requests.

    Catalogs have a row per ``run_date`` and item: the last copy by fetch time, page and
    place.  Attempts of one request share ``request_id``, or else resource, offset and
    kind.  Requests have their ``attempts`` and how many of them were ``good``.
    """
    request = ["request_id"] if "request_id" in pages.columns else [
        "resource", "start", "with_metadata"]
    classified = classify_pages(pages).withColumn("run_date", F.to_date("fetched_at")).checkpoint(
        eager=True)
    requests = classified.groupBy("run_date", *request).agg(
        F.count("*").alias("attempts"), F.count_if("usable").alias("good"))
    partial = requests.where("good = 0").select("run_date").distinct()
    items = page_documents(classified.join(partial, "run_date", "left_anti"), "items")
    catalogs = pick_one(items.withColumn("run_date", F.to_date("fetched_at")),
                        ["run_date", "doc_id"],
                        [F.desc("fetched_at"), F.desc("page_id"), F.desc("page_pos")])
    return catalogs, requests


def run_cost_reports(spark: SparkSession, fetch: Callable[[str], DataFrame],
                     out: str) -> DataFrame:
    """Load the purchases, read the catalog and build each run's cost report, in one call.

    ``fetch(resource)`` brings the pages of ``bills`` and of ``items``;
    ``sources.api.read_api_pages`` repeats failed requests.  Purchases are added to
    ``out/purchase_lines``.  Reports are written to ``out/cost_reports`` and, with a header,
    as CSV to ``out/cost_reports_csv``, one folder a run; a repeated run replaces its own.
    Each call appends its runs to ``out/report_runs`` and requests that never got an answer
    to ``out/unrecovered_items``.  The reports of this call are returned.
    """
    call = uuid.uuid4().hex
    added = load_purchase_increment(spark, fetch("bills"), f"{out}/purchase_lines")
    log.info("%d purchase lines added before the reports", added)
    catalogs, requests = read_runs(fetch("items"))
    purchases = read_line_table(spark, f"{out}/purchase_lines", schemas.PURCHASE_LINES)
    items = catalogs.select(
        "run_date", F.col("doc_id").alias("id"), F.col("name").alias("nombre"),
        stock_on_hand("inventory").alias("cantidad_x"),
        product_family("customFields").alias("familia"),
        stock_start_date("inventory").alias("fecha_inicial"))
    reports = items.join(stats_of(purchases), "nombre").select(*RUN_REPORT).checkpoint(eager=True)
    for name, kind, options in (("cost_reports", "parquet", {}),
                                ("cost_reports_csv", "csv", CSV_WRITE_OPTIONS)):
        (reports.repartition("run_date").write.mode("overwrite").format(kind).options(**options)
         .option("partitionOverwriteMode", "dynamic").partitionBy("run_date")
         .save(f"{out}/{name}"))
    lost = requests.where("good = 0").withColumn("call", F.lit(call))
    lost.write.mode("append").parquet(f"{out}/unrecovered_items")
    rows = reports.groupBy("run_date").agg(F.count("*").alias("items"))
    (requests.groupBy("run_date").agg(
        F.count("*").alias("requests"), F.sum("attempts").alias("attempts"),
        F.count_if(F.col("good") == 0).alias("unrecovered"))
     .join(rows, "run_date", "left").withColumns({
         "items": F.coalesce("items", F.lit(0).cast("bigint")), "call": F.lit(call),
         "status": F.when(F.col("unrecovered") > 0, "no report").otherwise("ok")})
     .write.mode("append").parquet(f"{out}/report_runs"))
    return reports


def daily_cost_reports(spark: SparkSession, tables: str) -> DataFrame:
    """The cost report of every catalog run, over purchases brought up to date first."""
    out = work_dir(spark, "daily_cost_reports")
    store_purchase_lines(spark, tables, f"{out}/purchase_lines")
    pages = {"bills": landed.read_pages(spark, tables),
             "items": landed.read_catalog_pages(spark, tables)}
    return run_cost_reports(spark, pages.__getitem__, out)


def changes_between_runs(catalogs: DataFrame) -> DataFrame:
    """Items added, removed or changed (name, status, list price) since the run before."""
    price = F.get(F.filter("price", lambda p: p["idPriceList"] == "1"), F.lit(0))["price"]
    fields = ["nombre", "status", "price"]
    seen = catalogs.select("run_date", F.col("doc_id").alias("id"), F.col("name").alias("nombre"),
                           "status", price.alias("price")).checkpoint(eager=True)
    # One row per run: a window over dates, not over items.
    runs = seen.select("run_date").distinct().select(
        "run_date", F.lead("run_date").over(Window.orderBy("run_date")).alias("next_run"),
        F.lag("run_date").over(Window.orderBy("run_date")).alias("_before"))
    later = seen.join(runs.where("_before is not null").select("run_date"), "run_date")
    earlier = seen.join(runs.where("next_run is not null"), "run_date").select(
        F.col("next_run").alias("run_date"), "id", *[F.col(f).alias(f"prev_{f}") for f in fields],
        F.lit(True).alias("_was"))
    met = later.withColumn("_is", F.lit(True)).join(earlier, ["run_date", "id"], "full")
    same = F.lit(True)
    for f in fields:
        same = same & F.col(f).eqNullSafe(F.col(f"prev_{f}"))
    change = F.when(F.col("_was").isNull(), "added").when(F.col("_is").isNull(), "removed").when(
        ~same, "changed")
    return met.withColumn("change", change).where("change is not null").select(
        "run_date", "id", "change", *fields, *[f"prev_{f}" for f in fields])


def catalog_changes(spark: SparkSession, tables: str) -> DataFrame:
    """What changed in the catalog from one full read to the next."""
    catalogs, _ = read_runs(landed.read_catalog_pages(spark, tables))
    return changes_between_runs(catalogs)


# Reference SQL (DuckDB): the sound runs' catalogs, compared pairwise.
CATALOG_CHANGES_SQL = """
WITH p AS (
  SELECT page_id, request_id, fetched_at, CAST(fetched_at AS DATE) AS run_date,
         CASE WHEN http_status = 200 AND json_valid(body) THEN
           CASE WHEN json_type(body) = 'ARRAY' THEN CAST(body AS JSON)
                WHEN json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data') END
         END AS docs
  FROM catalog_pages),
bad AS (SELECT run_date FROM p GROUP BY run_date, request_id HAVING count(docs) = 0),
d AS (
  SELECT run_date, fetched_at, page_id, unnest(range(CAST(json_array_length(docs) AS BIGINT))) AS i,
         unnest(CAST(docs AS JSON[])) AS doc
  FROM p WHERE docs IS NOT NULL AND run_date NOT IN (SELECT run_date FROM bad)),
c AS (
  SELECT run_date, CAST(doc->>'id' AS BIGINT) AS id, doc->>'name' AS nombre,
         doc->>'status' AS status, CAST(list_filter(CAST(doc->'price' AS JSON[]),
           lambda x: x->>'idPriceList' = '1')[1]->>'price' AS DECIMAL(18,4)) AS price
  FROM d QUALIFY row_number() OVER (PARTITION BY run_date, CAST(doc->>'id' AS BIGINT)
                                    ORDER BY fetched_at DESC, page_id DESC, i DESC) = 1),
r AS (SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS before
      FROM (SELECT DISTINCT run_date FROM c)),
n AS (SELECT c.* FROM c JOIN r USING (run_date) WHERE before IS NOT NULL),
o AS (SELECT r.run_date, c.* EXCLUDE (run_date) FROM c JOIN r ON c.run_date = r.before)
SELECT coalesce(n.run_date, o.run_date) AS run_date, coalesce(n.id, o.id) AS id,
       CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END
         AS change,
       n.nombre, n.status, n.price, o.nombre AS prev_nombre, o.status AS prev_status,
       o.price AS prev_price
FROM n FULL JOIN o ON n.run_date = o.run_date AND n.id = o.id
WHERE n.id IS NULL OR o.id IS NULL OR n.nombre IS DISTINCT FROM o.nombre
   OR n.status IS DISTINCT FROM o.status OR n.price IS DISTINCT FROM o.price
"""
