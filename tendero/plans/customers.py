"""Customer analytics: cohorts, RFM scores and behaviour segments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tendero.functions.labels import month_of
from tendero.operators.ordering import value_positions
from tendero.operators.spread import join_spread
from tendero.plans.documents import (
    DOCUMENT_VIEWS_SQL,
    array_count,
    current_catalog,
    sold_invoices,
)
from tendero.plans.margins import family_by_name
from tendero.plans.sales import sold_line_rows
from tendero.schemas import MONEY

REPORT_DATE = dt.date(2024, 6, 1)


def _client_invoices(spark: SparkSession, tables: str) -> DataFrame:
    """Sold invoices with a client id."""
    return sold_invoices(spark, tables).where(
        F.col("client").isNotNull() & F.col("client.id").isNotNull()).withColumn(
        "client_id", F.col("client.id"))


def customer_cohorts(spark: SparkSession, tables: str) -> DataFrame:
    """Clients of each first-purchase month active again k months later."""
    inv = _client_invoices(spark, tables)
    # Distinct (client, month) first: a client's rows shrink to one per active month.
    active = inv.select("client_id", F.trunc("date", "month").alias("m")).distinct()
    first = active.groupBy("client_id").agg(F.min("m").alias("c"))
    j = active.join(first, "client_id", "inner")
    g = j.groupBy("c", F.months_between("m", "c").cast("int").alias("offset")).agg(
        F.count("*").alias("clients"))
    size = F.max(F.when(F.col("offset") == 0, F.col("clients"))).over(Window.partitionBy("c"))
    return g.select(month_of("c").alias("cohort"), "offset", "clients",
                    size.alias("cohort_size"),
                    (F.col("clients") / size).alias("retention"))


_RFM = (("recency", True, "r_score"), ("frequency", False, "f_score"),
        ("monetary", False, "m_score"))


def rfm_scores(spark: SparkSession, tables: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 per client, by exact rank.

    Ranks come from a distributed positions operator rather than a window
    over all clients, which would run in a single task.  The three measures
    are stacked as (measure, value) rows, so one range-partitioned pass ranks
    all of them; values are exact decimals, so ties stay ties.  Clients that
    share a common value, such as one purchase, are dealt out in the join.
    """
    inv = _client_invoices(spark, tables)
    clients = inv.groupBy("client_id").agg(
        F.datediff(F.lit(as_of), F.max("date")).cast("int").alias("recency"),
        F.count("*").alias("frequency"),
        F.sum("total").cast(MONEY).alias("monetary")).checkpoint(eager=True)
    stacked = clients.select("client_id", F.explode(F.array(*[
        F.struct(F.lit(name).alias("measure"),
                 (-F.col(value) if desc else F.col(value)).cast("decimal(38,4)").alias("_v"))
        for value, desc, name in _RFM])).alias("m")).select("client_id", "m.measure", "m._v")
    pos = value_positions(stacked, ["measure"], "_v")
    fifth = F.lit(1) + F.floor(F.lit(5) * F.col("below") / F.col("n"))
    scored = pos.select("measure", "_v", "c", fifth.cast("int").alias("score")).checkpoint(
        eager=True)
    per_client = join_spread(stacked, scored, ["measure", "_v"], "c", "client_id").groupBy(
        "client_id").agg(*[F.max(F.when(F.col("measure") == name, F.col("score"))).alias(name)
                           for _, _, name in _RFM])
    out = clients.join(per_client, "client_id", "inner")
    return out.select("client_id", "recency", "frequency", "monetary", "r_score", "f_score",
                      "m_score",
                      (F.col("r_score") * 100 + F.col("f_score") * 10 + F.col("m_score"))
                      .cast("int").alias("rfm"))


MEASURES = ("recency", "frequency", "spend", "avg_ticket", "basket_lines")


def customer_features(spark: SparkSession, tables: str,
                      as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Per client: recency, frequency, spend, average ticket and basket size."""
    inv = _client_invoices(spark, tables).withColumn("n_lines", array_count("items"))
    return inv.groupBy("client_id").agg(
        F.datediff(F.lit(as_of), F.max("date")).cast("double").alias("recency"),
        F.count("*").cast("double").alias("frequency"),
        F.sum("total").cast("double").alias("spend"),
        F.avg(F.col("total").cast("double")).alias("avg_ticket"),
        F.avg("n_lines").cast("double").alias("basket_lines"))


def basket_mix(spark: SparkSession, tables: str, families: int = 8) -> DataFrame:
    """Per client: ``mix``, the shares of its spend on each of the largest product families.

    The shares follow the families' order by spend over all clients; what remains to 1
    went to other families or names without one.
    """
    spend = sold_line_rows(spark, tables).where(F.col("client.id").isNotNull()).groupBy(
        F.col("client.id").alias("client_id"), "name").agg(F.sum("total").alias("t"))
    known = family_by_name(current_catalog(spark, tables))
    spend = spend.join(known, "name", "left").groupBy("client_id", "familia").agg(
        F.sum("t").cast("double").alias("t")).checkpoint(eager=True)
    largest = spend.where(F.col("familia").isNotNull()).groupBy("familia").agg(
        F.sum("t").alias("t")).orderBy(F.desc("t"), "familia").limit(families).collect()
    whole = F.sum(F.abs("t"))
    shares = [F.coalesce(F.sum(F.when(F.col("familia") == row["familia"], F.col("t"))) /
                         F.when(whole > 0, whole), F.lit(0.0)) for row in largest]
    return spend.groupBy("client_id").agg(
        F.array(*shares, *[F.lit(0.0)] * (families - len(shares))).alias("mix"))


def segment_clients(features: DataFrame, k: int, seed: int) -> DataFrame:
    """``features`` plus ``segment``: k-means on scaled log measures and spend shares."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import array_to_vector

    # Clients with net returns have negative spend; the logarithm keeps the sign.
    known = features.withColumns({
        **{f"_l_{c}": F.signum(c) * F.log1p(F.abs(c)) for c in MEASURES},
        "_mix": array_to_vector("mix")}).checkpoint(eager=True)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=[f"_l_{c}" for c in MEASURES], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_scaled", withMean=True, withStd=True),
        VectorAssembler(inputCols=["_scaled", "_mix"], outputCol="_x"),
        KMeans(featuresCol="_x", predictionCol="segment", k=k, seed=seed),
    ])
    found = pipeline.fit(known).transform(known)
    return found.select(*features.columns, F.col("segment").cast("int"))


def customer_segments(spark: SparkSession, tables: str, k: int = 5, seed: int = 42,
                      as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Cluster clients into ``k`` segments by how often, how much and what they buy.

    Output: client_id, segment, and the features the segment was learnt from.
    """
    features = customer_features(spark, tables, as_of).join(
        basket_mix(spark, tables), "client_id", "left").withColumn(
        "mix", F.coalesce("mix", F.array_repeat(F.lit(0.0), 8)))
    return segment_clients(features, k, seed).select("client_id", "segment", *MEASURES, "mix")


# Reference SQL (DuckDB) for the reports above; ranks with a plain window.
_CLIENT_SQL = "c AS (SELECT *, client.id AS client_id FROM sold WHERE client.id IS NOT NULL)"

CUSTOMER_COHORTS_SQL = f"""
WITH {DOCUMENT_VIEWS_SQL}, {_CLIENT_SQL},
a AS (SELECT DISTINCT client_id, date_trunc('month', date) AS m FROM c),
f AS (SELECT client_id, min(m) AS cm FROM a GROUP BY 1),
g AS (SELECT f.cm, CAST(date_diff('month', f.cm, a.m) AS INTEGER) AS "offset",
             count(*) AS clients FROM a JOIN f USING (client_id) GROUP BY ALL)
SELECT strftime(cm, '%Y-%m') AS cohort, "offset", clients,
       max(CASE WHEN "offset" = 0 THEN clients END) OVER (PARTITION BY cm) AS cohort_size,
       clients / max(CASE WHEN "offset" = 0 THEN clients END) OVER (PARTITION BY cm) AS retention
FROM g
"""

RFM_SCORES_SQL = f"""
WITH {DOCUMENT_VIEWS_SQL}, {_CLIENT_SQL},
k AS (SELECT client_id, CAST(date_diff('day', max(date), DATE '2024-06-01') AS INTEGER) AS recency,
             count(*) AS frequency, CAST(sum(total) AS DECIMAL(18,4)) AS monetary
      FROM c GROUP BY 1),
r AS (SELECT *, count(*) OVER () AS n,
             rank() OVER (ORDER BY recency DESC) AS rr,
             rank() OVER (ORDER BY frequency) AS fr,
             rank() OVER (ORDER BY monetary) AS mr FROM k)
SELECT client_id, recency, frequency, monetary,
       CAST(1 + floor(5 * (rr - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (fr - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (mr - 1) / n) AS INTEGER) AS m_score,
       CAST((1 + floor(5 * (rr - 1) / n)) * 100 + (1 + floor(5 * (fr - 1) / n)) * 10
            + (1 + floor(5 * (mr - 1) / n)) AS INTEGER) AS rfm
FROM r
"""
