"""Product analytics: basket pairs, price anomalies, name groups, demand
forecasts and a family classifier."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.functions.catalog import custom_field_by_id
from tendero.functions.money import quotient
from tendero.operators.components import link_components
from tendero.operators.ordering import group_median, value_positions
from tendero.operators.spread import join_spread
from tendero.plans.documents import (
    DOCUMENT_VIEWS_SQL,
    bill_rows,
    current_catalog,
    invoice_rows,
    sold_invoices,
)
from tendero.plans.purchasing import _costed_lines
from tendero.plans.quality import normal_name
from tendero.plans.sales import sold_line_rows
from tendero.sources import landed


def basket_pairs(spark: SparkSession, tables: str, min_together: int = 5) -> DataFrame:
    """Pairs of names sold together on at least ``min_together`` invoices."""
    baskets = sold_invoices(spark, tables).select(
        F.array_distinct(F.filter(F.col("items.name"), lambda n: n.isNotNull())).alias("b"))
    return basket_pair_stats(baskets, min_together)


def _pairs_after_each_position(shapes: DataFrame) -> DataFrame:
    """(w, a, z) for every a before z in each sorted basket ``b`` of weight ``w``.

    Each position takes only the names after it along, and the positions are dealt out
    before pairs are formed, so one large basket's pairs are formed by many tasks.
    """
    pos = shapes.select("w", "b", F.posexplode("b").alias("i", "a"))
    rest = pos.select("w", "a", F.slice("b", F.col("i") + 2, F.size("b")).alias("rest"))
    return rest.where(F.size("rest") > 0).repartition(F.xxhash64("a", "rest")).select(
        "w", "a", F.explode("rest").alias("z"))


def basket_pair_stats(baskets: DataFrame, min_together: int = 5) -> DataFrame:
    """Support, confidence and lift of name pairs over baskets (column ``b``,
    an array of distinct non-null names).

    Apriori's pair level: a pair can reach the threshold only if both names
    do, so baskets keep only such names.  Identical baskets are then counted
    once with a weight, and pair counts are combined map-side.
    """
    baskets = baskets.where(F.size("b") > 0).checkpoint(eager=True)
    n = baskets.count()
    per_name = baskets.select(F.explode("b").alias("name")).groupBy("name").agg(
        F.count("*").alias("c"))
    frequent = per_name.where(F.col("c") >= min_together)
    # Names below the threshold leave the baskets before any pair is formed.
    kept = baskets.withColumn("_bid", F.monotonically_increasing_id()).select(
        "_bid", F.explode("b").alias("name")).join(frequent.select("name"), "name", "left_semi")
    shapes = kept.groupBy("_bid").agg(F.array_sort(F.collect_list("name")).alias("b")).where(
        F.size("b") >= 2).groupBy("b").agg(F.count("*").alias("w"))
    together = _pairs_after_each_position(shapes).groupBy(F.col("a").alias("name_a"), F.col("z").alias("name_b")).agg(
        F.sum("w").alias("together")).where(F.col("together") >= min_together)
    a = frequent.select(F.col("name").alias("name_a"), F.col("c").alias("ca"))
    b = frequent.select(F.col("name").alias("name_b"), F.col("c").alias("cb"))
    j = together.join(a, "name_a").join(b, "name_b")
    support = F.col("together") / F.lit(n)
    return j.select(
        "name_a", "name_b", F.col("together").cast("bigint"), support.alias("support"),
        (F.col("together") / F.col("ca")).alias("confidence_ab"),
        (F.col("together") / F.col("cb")).alias("confidence_ba"),
        (support / ((F.col("ca") / F.lit(n)) * (F.col("cb") / F.lit(n)))).alias("lift"))


def price_anomalies(spark: SparkSession, tables: str, min_lines: int = 5,
                    k: float = 5.0, flat_share: float = 0.5) -> DataFrame:
    """Purchase lines whose unit cost is far from the name's median (median / MAD rule).

    Medians are exact and computed with distributed order statistics, so a
    name holding a large share of all lines is split across range partitions
    instead of being gathered into one task, and dealt out again in the joins.
    """
    lines = _costed_lines(spark, tables).select(
        "doc_id", "line_no", F.col("name").alias("nombre"),
        quotient("total", "quantity").alias("unit")).checkpoint(eager=True)
    med = group_median(lines, ["nombre"], "unit").where(F.col("n") >= min_lines).select(
        "nombre", "n", F.col("median").alias("med")).checkpoint(eager=True)
    dev = join_spread(lines, med, ["nombre"], "n", "doc_id").where("med is not null").withColumn(
        "dev", F.abs(F.col("unit") - F.col("med"))).checkpoint(eager=True)
    mad = group_median(dev, ["nombre"], "dev").select(
        "nombre", "n", F.col("median").alias("mad")).checkpoint(eager=True)
    j = join_spread(dev, mad, ["nombre"], "n", "doc_id")
    flagged = ((F.col("mad") > 0) & (F.col("dev") > k * F.col("mad"))) | (
        (F.col("mad") == 0) & (F.col("dev") > flat_share * F.col("med")))
    return j.where(flagged).select(
        "doc_id", "line_no", "nombre", F.col("unit").alias("unit_cost"),
        F.col("med").alias("median"), "mad",
        F.when(F.col("mad") > 0, F.col("dev") / F.col("mad")).alias("score"))


def name_links(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct (product id, normal name) links from the catalog and every line."""
    cat = landed.read_products(spark, tables).select(
        landed.integer_id("id").alias("pid"), F.col("name").alias("spelling"))
    def line_links(rows: DataFrame, array: str) -> DataFrame:
        lines = rows.select(F.explode(array).alias("l")).select(
            F.col("l.id").alias("lid"), F.col("l.name").alias("spelling")).where(
            F.col("lid").isNotNull() & F.col("spelling").isNotNull())
        return lines.select(landed.integer_id("lid").alias("pid"), "spelling")
    links = cat.unionByName(line_links(invoice_rows(spark, tables), "items")).unionByName(
        line_links(bill_rows(spark, tables), "purchases.items")).where(
        F.col("pid").isNotNull() & F.col("spelling").isNotNull()).distinct()
    spellings = links.select("spelling").distinct().withColumn("norm", normal_name("spelling"))
    return links.join(spellings, "spelling").select("pid", "norm").distinct()


def product_name_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Connected components of product ids linked through shared normal names.

    Ids and normal names form a bipartite graph; its components are found by
    label propagation over the link table (``link_components``), so no group is
    ever gathered into one task.
    """
    links = name_links(spark, tables).checkpoint(eager=True)
    labels = link_components(links, "pid", "norm", distinct=False)
    sizes = labels.groupBy("label").agg(F.count("*").alias("group_ids"))
    names = links.join(labels, "pid").select("label", "norm").distinct().groupBy("label").agg(
        F.count("*").alias("group_names"))
    return labels.join(sizes, "label").join(names, "label").select(
        F.col("pid").alias("product_id"), F.col("label").alias("group_id"),
        F.col("group_ids").cast("bigint"), F.col("group_names").cast("bigint"))


def demand_forecast(spark: SparkSession, tables: str, horizon: int = 4) -> DataFrame:
    """Weekly units per product name for the ``horizon`` weeks after the data ends.

    A least-squares trend over all complete weeks since the first sale of any
    product, weeks without sales counting as zero, is projected forward and
    clipped at zero.  Every name ever sold gets a forecast.
    """
    lines = sold_line_rows(spark, tables).where(F.col("name").isNotNull())
    week = F.date_trunc("week", F.col("date")).cast("date")
    weekly = lines.groupBy(F.col("name").alias("nombre"), week.alias("week")).agg(
        F.sum("quantity").cast("double").alias("units"))
    first_day, last_day = lines.agg(F.min("date"), F.max("date")).collect()[0]
    if last_day is None:
        return spark.createDataFrame(
            [], "nombre string, week_start date, weeks_ahead int, forecast_units double")
    # Fit on complete weeks (ending on the Sunday on or before the last sale);
    # forecast the weeks after the one holding the last sale.
    monday = last_day - dt.timedelta(days=last_day.weekday())
    last_week = monday - dt.timedelta(days=7) if last_day.weekday() < 6 else monday
    first_ahead = monday + dt.timedelta(days=7)
    gap = (first_ahead - last_week).days // 7
    first_week = first_day - dt.timedelta(days=first_day.weekday())
    history_weeks = max(1, (last_week - first_week).days // 7 + 1)
    w = weekly.withColumn(
        "idx", (F.datediff("week", F.lit(last_week)) / 7).cast("int") + (history_weeks - 1))
    centre = (history_weeks - 1) / 2
    ss = history_weeks * (history_weeks ** 2 - 1) / 12 or 1.0
    # Sales of the week under way don't count yet, but their names are forecast.
    units = F.when(F.col("idx") < history_weeks, F.coalesce("units", F.lit(0.0))).otherwise(0.0)
    fit = w.groupBy("nombre").agg(
        (F.sum(units) / history_weeks).alias("mean"),
        (F.sum((F.col("idx") - centre) * units) / ss).alias("slope"))
    ahead = fit.select("nombre", "mean", "slope",
                       F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    steps = F.col("h") + (gap - 1) + (history_weeks - 1 - centre)
    forecast = F.col("mean") + F.col("slope") * steps
    return ahead.select(
        "nombre", F.date_add(F.lit(first_ahead), (F.col("h") - 1) * 7).alias("week_start"),
        F.col("h").cast("int").alias("weeks_ahead"),
        F.greatest(forecast, F.lit(0.0)).alias("forecast_units"))


def product_family_classifier(spark: SparkSession, tables: str, holdout_every: int = 5,
                              family_field: str = "2") -> DataFrame:
    """Learn a product's family from its name; predict held-out and unlabelled names.

    Labelled items are numbered by ascending id; every ``holdout_every``-th
    (numbers 4, 9, 14, ...) is held out.  A multinomial naive Bayes model over
    the words of the lower-cased name is trained on the rest.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer

    catalog = current_catalog(spark, tables).select(
        F.col("doc_id").alias("id"), F.col("name").alias("nombre"),
        custom_field_by_id(family_field, "customFields").alias("familia"))
    labelled = catalog.where(F.col("familia").isNotNull() & F.col("nombre").isNotNull())
    numbered = labelled.join(
        value_positions(labelled.select("id"), [], "id").select("id", "below"), "id")
    holdout_flag = (F.col("below") % holdout_every) == (holdout_every - 1)
    train = numbered.where(~holdout_flag).checkpoint(eager=True)
    held = numbered.where(holdout_flag).groupBy("nombre").agg(F.min("familia").alias("familia"))
    line_names = invoice_rows(spark, tables).select(F.explode("items.name").alias("nombre"))
    line_names = line_names.unionByName(bill_rows(spark, tables).select(
        F.explode("purchases.items.name").alias("nombre"))).where(
        F.col("nombre").isNotNull()).distinct()
    unlabeled = line_names.join(labelled.select("nombre").distinct(), "nombre", "left_anti")
    indexer = StringIndexer(inputCol="familia", outputCol="label").fit(train)
    model = Pipeline(stages=[
        RegexTokenizer(inputCol="nombre", outputCol="words", pattern=r"[^\p{L}\p{M}\p{N}]+",
                       toLowercase=True),
        HashingTF(inputCol="words", outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=0.5),
    ]).fit(indexer.transform(train))
    to_label = IndexToString(inputCol="prediction", outputCol="familia_pred",
                             labels=indexer.labels)
    rows = held.select(F.lit("holdout").alias("split"), "nombre", "familia").unionByName(
        unlabeled.select(F.lit("unlabeled").alias("split"), "nombre",
                         F.lit(None).cast("string").alias("familia")))
    scored = to_label.transform(model.transform(rows))
    return scored.select("split", "nombre", "familia", "familia_pred")


# Reference SQL (DuckDB): the median / MAD rule with DuckDB's exact median.
PRICE_ANOMALIES_SQL = f"""
WITH {DOCUMENT_VIEWS_SQL},
u AS (SELECT doc_id, CAST(line_no AS INTEGER) AS line_no, l.name AS nombre,
             CAST(l.total AS DOUBLE) / CAST(l.quantity AS DOUBLE) AS unit
      FROM bought_lines WHERE l.name IS NOT NULL AND l.quantity > 0 AND l.total IS NOT NULL),
m AS (SELECT nombre, median(unit) AS med FROM u GROUP BY 1 HAVING count(*) >= 5),
d AS (SELECT u.*, m.med, abs(u.unit - m.med) AS dev FROM u JOIN m USING (nombre)),
a AS (SELECT nombre, median(dev) AS mad FROM d GROUP BY 1)
SELECT doc_id, line_no, nombre, unit AS unit_cost, med AS median, mad,
       CASE WHEN mad > 0 THEN dev / mad END AS score
FROM d JOIN a USING (nombre)
WHERE (mad > 0 AND dev > 5 * mad) OR (mad = 0 AND dev > 0.5 * med)
"""


BASKET_PAIRS_SQL = f"""
WITH {DOCUMENT_VIEWS_SQL},
b AS (SELECT DISTINCT doc_id, l.name AS name FROM sold_lines WHERE l.name IS NOT NULL),
n AS (SELECT count(DISTINCT doc_id) AS n FROM b),
c AS (SELECT name, count(*) AS c FROM b GROUP BY 1),
p AS (SELECT x.name AS name_a, y.name AS name_b, count(*) AS together
      FROM b x JOIN b y ON x.doc_id = y.doc_id AND x.name < y.name GROUP BY 1, 2
      HAVING count(*) >= 5)
SELECT name_a, name_b, together, together / n AS support, together / ca.c AS confidence_ab,
       together / cb.c AS confidence_ba,
       (together / n) / ((ca.c / n) * (cb.c / n)) AS lift
FROM p, n, c ca, c cb WHERE ca.name = p.name_a AND cb.name = p.name_b
"""
