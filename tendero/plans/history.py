"""What happened when: an invoice's versions over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tendero.plans.increments import invoice_candidates
from tendero.sources import landed


def invoice_versions(copies: DataFrame) -> DataFrame:
    """Versions of each invoice from its fetched ``copies``.

    A version starts whenever status, total or amount paid differ from the copy before,
    by ``fetched_at``; a return to earlier values is a new version.  Table rows (``src``
    0) come before page copies of the same time.  Equal copies are counted before they
    are put in order.
    """
    values = ["status", "total", "totalPaid"]
    counted = copies.groupBy("doc_id", "fetched_at", "src", "page_id", *values).agg(
        F.count("*").alias("n"))
    in_order = Window.partitionBy("doc_id").orderBy("fetched_at", "src", "page_id", *values)
    now = F.struct(*values)
    # The first copy has none before it: null, which equals no struct.
    changed = ~F.lag(now).over(in_order).eqNullSafe(now)
    version = F.sum(F.col("_changed").cast("int")).over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    versions = (counted.withColumn("_changed", changed)
                .withColumn("version", version.cast("int"))
                .groupBy("doc_id", "version").agg(
                    F.first("status").alias("status"), F.first("total").alias("total"),
                    F.first("totalPaid").alias("total_paid"), F.sum("n").alias("copies"),
                    F.min("fetched_at").alias("valid_from")))
    until = F.lead("valid_from").over(Window.partitionBy("doc_id").orderBy("version"))
    return versions.withColumn("valid_to", until)


def invoice_history(spark: SparkSession, tables: str) -> DataFrame:
    """Which status, total and paid amount every invoice had, and from when to when."""
    return invoice_versions(invoice_candidates(spark, tables, landed.read_pages(spark, tables)))


INVOICE_HISTORY_SQL = """
WITH p AS (
  SELECT page_id, fetched_at, CASE WHEN json_valid(body) THEN
           CASE json_type(body) WHEN 'ARRAY' THEN CAST(body AS JSON)
                ELSE json_extract(body, '$.data') END END AS docs
  FROM api_pages WHERE resource = 'invoices' AND http_status = 200),
d AS (SELECT page_id, fetched_at, unnest(json_transform(docs, '["JSON"]')) AS d
      FROM p WHERE json_type(docs) = 'ARRAY'),
c AS (SELECT CAST(id AS BIGINT) AS doc_id, fetched_at, 0 AS src, 0 AS page_id, status, total,
             totalPaid AS paid FROM invoices
      UNION ALL
      SELECT CAST(json_extract_string(d, '$.id') AS BIGINT), fetched_at, 1, page_id,
             json_extract_string(d, '$.status'),
             CAST(json_extract_string(d, '$.total') AS DECIMAL(18,4)),
             CAST(json_extract_string(d, '$.totalPaid') AS DECIMAL(18,4)) FROM d),
o AS (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY fetched_at, src, page_id) AS rn
      FROM c),
s AS (SELECT b.*, a.rn IS NULL OR a.status IS DISTINCT FROM b.status
             OR a.total IS DISTINCT FROM b.total OR a.paid IS DISTINCT FROM b.paid AS starts
      FROM o b LEFT JOIN o a ON a.doc_id = b.doc_id AND a.rn = b.rn - 1),
v AS (SELECT *, CAST(sum(CAST(starts AS INTEGER)) OVER (PARTITION BY doc_id ORDER BY rn)
             AS INTEGER) AS version FROM s)
SELECT doc_id, version, arg_min(status, rn) AS status, arg_min(total, rn) AS total,
       arg_min(paid, rn) AS total_paid, count(*) AS copies, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY doc_id ORDER BY version) AS valid_to
FROM v GROUP BY doc_id, version
"""
