"""Jobs over the raw API page log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.session import work_dir
from tendero.sources import landed
from tendero.sources.pages import (
    classify_pages,
    page_documents,
    page_offsets,
    quarantined,
    source_totals,
)

RESOURCES = ("invoices", "bills", "items")


def classified_pages(spark: SparkSession, tables: str) -> DataFrame:
    return classify_pages(landed.read_pages(spark, tables))


def source_total(spark: SparkSession, tables: str) -> DataFrame:
    """Collection sizes read from the metadata envelopes of the count probes."""
    return source_totals(classified_pages(spark, tables))


def page_plan(spark: SparkSession, tables: str) -> DataFrame:
    """Page offsets a full read needs, per count probe."""
    return page_offsets(classified_pages(spark, tables))


def ingest_pages(spark: SparkSession, pages: DataFrame, out: str) -> DataFrame:
    """Land every page document per resource and quarantine unusable pages.

    Writes ``out/documents/<resource>`` (typed documents with page_id and
    fetched_at), ``out/quarantine`` and ``out/totals``.  Returns one row per
    (resource, doc_id) with its fetch history.
    """
    classified = classify_pages(pages).checkpoint(eager=True)
    quarantined(classified).write.mode("overwrite").parquet(f"{out}/quarantine")
    source_totals(classified).write.mode("overwrite").parquet(f"{out}/totals")
    summaries = []
    for resource in RESOURCES:
        docs = page_documents(classified, resource)
        docs.write.mode("overwrite").parquet(f"{out}/documents/{resource}")
        landed_docs = spark.read.parquet(f"{out}/documents/{resource}")
        per_page = landed_docs.groupBy("doc_id", "page_id", "fetched_at").agg(
            F.count("*").alias("_n"))
        history = per_page.groupBy("doc_id").agg(
            F.count("*").cast("int").alias("copies"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
            F.min(F.struct("fetched_at", "page_id")).getField("page_id").alias("first_page_id"))
        versions = landed_docs.groupBy("doc_id").agg(
            F.count_distinct(F.xxhash64("content")).cast("int").alias("versions"))
        summaries.append(history.join(versions, "doc_id").withColumn(
            "resource", F.lit(resource)))
    out_df = summaries[0]
    for s in summaries[1:]:
        out_df = out_df.unionByName(s)
    return out_df.select("resource", "doc_id", "copies", "first_fetched_at",
                         "last_fetched_at", "first_page_id", "versions")


def page_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the page log into landed documents per resource, with a quarantine."""
    return ingest_pages(spark, landed.read_pages(spark, tables), work_dir(spark, "page_ingest"))


# Reference SQL (DuckDB) over a view named api_pages.
SOURCE_TOTAL_SQL = """
WITH t AS (
  SELECT page_id, resource, fetched_at,
         json_extract_string(body, '$.metadata.total') AS total_text
  FROM api_pages WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body))
SELECT page_id, resource, fetched_at, TRY_CAST(total_text AS BIGINT) AS total
FROM t WHERE regexp_full_match(total_text, '-?[0-9]+') AND TRY_CAST(total_text AS BIGINT) IS NOT NULL
"""

PAGE_PLAN_SQL = f"""
WITH p AS ({SOURCE_TOTAL_SQL}),
q AS (SELECT p.page_id, p.resource, p.total, a.page_limit FROM p
      JOIN api_pages a ON a.page_id = p.page_id
      WHERE a.with_metadata AND p.total > 0 AND a.page_limit > 0)
SELECT page_id, resource, CAST(unnest(generate_series(0, total - 1, page_limit)) AS BIGINT) AS start
FROM q
"""
