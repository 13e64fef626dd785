"""Streaming form of the daily loads.

The page log is read as a file stream; each micro-batch goes through one
``foreachBatch`` sink that

* records a verdict per page (usable, or the quarantine reason),
* keeps, per document, the batch's earliest copy (page fetched_at, then
  smaller page_id) when it beats every copy seen in earlier batches, and
  appends its lines, tagged with the copy, to the sales or purchase line table,
* writes per-batch deltas of the running reports; when a late page carries an
  earlier copy of a document already counted, the daily delta also retracts
  what the old copy added.

Replaying a batch after a failure is harmless: a batch is compared only with
copies seen in *earlier* epochs, lines and seen copies are appended only
where their keys are absent, and deltas are stored per epoch and overwritten
on replay.  Readers keep only the lines and costs of each document's winning
copy and combine the deltas, so the result depends neither on how pages were
split into batches nor on the order they arrived in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero import schemas
from tendero.functions.money import trunc_quotient
from tendero.operators.copies import earliest_page_copy
from tendero.operators.flatten import purchase_line_rows, sales_line_rows
from tendero.operators.incremental import append_absent, id_range
from tendero.plans.documents import array_count, slim_bills, slim_invoices
from tendero.sources.pages import classify_pages, page_documents, quarantined
from tendero.sources.stored import read_line_table_or_none

# Per resource, every copy that was ever a document's earliest so far: the
# copy's key, its epoch and (for invoices) what it adds to the daily totals.
SEEN = ("doc_id bigint, fetched_at timestamp_ntz, page_id bigint, epoch bigint, "
        "date date, counted boolean, total decimal(38,4), lines bigint")
VERDICTS = ("page_id bigint, resource string, start bigint, with_metadata boolean, "
            "fetched_at timestamp_ntz, http_status int, reason string, usable boolean, "
            "epoch bigint")
DAILY_DELTA = "date date, invoices bigint, revenue decimal(38,4), lines bigint, epoch bigint"
COST_DELTA = ("nombre string, fecha date, bill_id bigint, unit_cost bigint, "
              "copy_fetched_at timestamp_ntz, copy_page_id bigint, epoch bigint")
COPY_COLUMNS = "copy_fetched_at timestamp_ntz, copy_page_id bigint"


def read_page_stream(spark: SparkSession, folder: str, pattern: str = "api_pages*",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The page log in ``folder``, as a stream: files or folders that match ``pattern``."""
    reader = spark.readStream.schema(schemas.API_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder}/{pattern}")


class PageStreamSink:
    """The ``foreachBatch`` handler; all state lives in tables under ``out``."""

    def __init__(self, spark: SparkSession, out: str):
        self.spark = spark
        self.out = out

    def path(self, name: str) -> str:
        return f"{self.out}/{name}"

    def _overwrite_epoch(self, df: DataFrame, name: str, epoch: int) -> None:
        (df.withColumn("epoch", F.lit(epoch).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch").parquet(self.path(name)))

    def _winners(self, resource: str, before: int, ids: DataFrame) -> DataFrame | None:
        """Per doc_id of ``ids``, the earliest copy seen in epochs before ``before``.

        Only the batch's ids are looked up: their range is pushed to the scan
        of the seen table (row groups outside it are skipped), then a semi-join
        keeps just those documents before ranking their copies.
        """
        seen = read_line_table_or_none(self.spark, self.path(f"seen/{resource}"),
                                       f"{SEEN}, line_no int")
        if seen is None:
            return None
        lo, hi = id_range(ids)
        if lo is None:
            return None
        seen = seen.where(F.col("doc_id").between(lo, hi) & (F.col("epoch") < before))
        return earliest_page_copy(seen.join(ids, "doc_id", "left_semi"))

    def _new_documents(self, classified: DataFrame, resource: str,
                       epoch: int) -> tuple[DataFrame, DataFrame | None]:
        """This batch's documents whose copy beats every copy seen before, and
        the seen copies they replace."""
        docs = page_documents(classified, resource)
        if resource == "bills":
            docs = docs.where(F.col("type") == "bill")
        first = earliest_page_copy(docs).checkpoint(eager=True)
        prev = self._winners(resource, epoch, first.select("doc_id"))
        replaced = None
        if prev is not None:
            p = prev.select("doc_id", F.col("fetched_at").alias("_pf"),
                            F.col("page_id").alias("_pp"))
            beats = (F.col("_pf").isNull() | (F.col("fetched_at") < F.col("_pf"))
                     | ((F.col("fetched_at") == F.col("_pf")) & (F.col("page_id") < F.col("_pp"))))
            first = first.join(p, "doc_id", "left").where(beats).drop("_pf", "_pp")
            replaced = prev.join(first.select("doc_id"), "doc_id", "left_semi")
        first = first.checkpoint(eager=True)
        return first, None if replaced is None else replaced.checkpoint(eager=True)

    def _mark_seen(self, docs: DataFrame, resource: str, epoch: int) -> None:
        if resource == "invoices":
            contribution = [
                "date", (~F.col("status").isin("void", "draft")).alias("counted"),
                F.col("total").cast("decimal(38,4)").alias("total"),
                array_count("items").cast("bigint").alias("lines")]
        else:
            contribution = [F.lit(None).cast("date").alias("date"),
                            F.lit(None).cast("boolean").alias("counted"),
                            F.lit(None).cast("decimal(38,4)").alias("total"),
                            F.lit(None).cast("bigint").alias("lines")]
        seen = docs.select("doc_id", "fetched_at", "page_id", F.lit(epoch).cast("bigint")
                           .alias("epoch"), *contribution,
                           F.lit(epoch).cast("int").alias("line_no"))
        append_absent(self.spark, seen, self.path(f"seen/{resource}"),
                      f"{SEEN}, line_no int", keys=("doc_id", "line_no"))

    @staticmethod
    def _with_copy(df: DataFrame, docs: DataFrame) -> DataFrame:
        keys = docs.select("doc_id", F.col("fetched_at").alias("copy_fetched_at"),
                           F.col("page_id").alias("copy_page_id"))
        return df.join(keys, "doc_id", "inner")

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        classified = classify_pages(batch).checkpoint(eager=True)
        self._overwrite_epoch(classified.select(
            "page_id", "resource", "start", "with_metadata", "fetched_at", "http_status",
            "reason", "usable"), "verdicts", epoch)

        invoices, replaced = self._new_documents(classified, "invoices", epoch)
        lines = self._with_copy(sales_line_rows(slim_invoices(invoices)), invoices)
        append_absent(self.spark, lines, self.path("sales_lines"),
                      f"{schemas.SALES_LINES}, {COPY_COLUMNS}",
                      keys=("doc_id", "line_no", "copy_fetched_at", "copy_page_id"))
        counted = invoices.where(~F.col("status").isin("void", "draft")).select(
            "date", F.lit(1).cast("bigint").alias("invoices"),
            F.col("total").cast("decimal(38,4)").alias("revenue"),
            array_count("items").cast("bigint").alias("lines"))
        if replaced is not None:
            # A late-arriving earlier copy replaces what the old copy added.
            counted = counted.unionByName(replaced.where("counted").select(
                "date", F.lit(-1).cast("bigint").alias("invoices"),
                (-F.col("total")).alias("revenue"), (-F.col("lines")).alias("lines")))
        daily = counted.groupBy("date").agg(
            F.sum("invoices").cast("bigint").alias("invoices"),
            F.sum("revenue").cast("decimal(38,4)").alias("revenue"),
            F.sum("lines").cast("bigint").alias("lines"))
        self._overwrite_epoch(daily, "daily_sales", epoch)
        self._mark_seen(invoices, "invoices", epoch)

        bills, _ = self._new_documents(classified, "bills", epoch)
        plines = self._with_copy(purchase_line_rows(slim_bills(bills)), bills)
        append_absent(self.spark, plines, self.path("purchase_lines"),
                      f"{schemas.PURCHASE_LINES}, {COPY_COLUMNS}",
                      keys=("doc_id", "line_no", "copy_fetched_at", "copy_page_id"))
        costs = plines.where(F.col("nombre").isNotNull()).groupBy(
            "nombre", "fecha", F.col("doc_id").alias("bill_id"), "copy_fetched_at",
            "copy_page_id").agg(F.max(trunc_quotient("total", "cantidad")).alias("unit_cost"))
        self._overwrite_epoch(costs, "last_cost", epoch)
        self._mark_seen(bills, "bills", epoch)


def run_page_stream(spark: SparkSession, pages: DataFrame, out: str) -> None:
    """Process every available page with the sink, then stop (a resumable run)."""
    query = (pages.writeStream.foreachBatch(PageStreamSink(spark, out))
             .option("checkpointLocation", f"{out}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _table(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """A table of the stream, empty while nothing has been stored."""
    stored = read_line_table_or_none(spark, path, ddl)
    return spark.createDataFrame([], ddl) if stored is None else stored


def _winning_copies(spark: SparkSession, out: str, resource: str) -> DataFrame:
    seen = _table(spark, f"{out}/seen/{resource}", f"{SEEN}, line_no int")
    return earliest_page_copy(seen).select(
        "doc_id", F.col("fetched_at").alias("copy_fetched_at"),
        F.col("page_id").alias("copy_page_id"))


def _current_lines(spark: SparkSession, out: str, name: str, resource: str,
                   ddl: str) -> DataFrame:
    lines = _table(spark, f"{out}/{name}", f"{ddl}, {COPY_COLUMNS}")
    keys = ["doc_id", "copy_fetched_at", "copy_page_id"]
    current = lines.join(_winning_copies(spark, out, resource), keys, "left_semi")
    return current.drop("copy_fetched_at", "copy_page_id")


def sales_lines_table(spark: SparkSession, out: str) -> DataFrame:
    """Lines of each invoice's earliest copy among all pages streamed so far."""
    return _current_lines(spark, out, "sales_lines", "invoices", schemas.SALES_LINES)


def purchase_lines_table(spark: SparkSession, out: str) -> DataFrame:
    """Lines of each bill's earliest copy among all pages streamed so far."""
    return _current_lines(spark, out, "purchase_lines", "bills", schemas.PURCHASE_LINES)


def daily_sales_totals(spark: SparkSession, out: str) -> DataFrame:
    """Running daily totals: the per-epoch deltas (corrections included) combined."""
    deltas = _table(spark, f"{out}/daily_sales", DAILY_DELTA)
    totals = deltas.groupBy("date").agg(
        F.sum("invoices").cast("bigint").alias("invoices"),
        F.sum("revenue").cast(schemas.MONEY).alias("revenue"),
        F.sum("lines").cast("bigint").alias("lines"))
    return totals.where(F.col("invoices") > 0)


def last_costs(spark: SparkSession, out: str) -> DataFrame:
    """Per name, the latest bill (by date, then id) and its top unit cost.

    Per-epoch rows hold one cost per (name, bill copy); only rows of each
    bill's winning copy count.
    """
    deltas = _table(spark, f"{out}/last_cost", COST_DELTA)
    keys = deltas.join(_winning_copies(spark, out, "bills").withColumnRenamed(
        "doc_id", "bill_id"), ["bill_id", "copy_fetched_at", "copy_page_id"], "left_semi")
    best = keys.groupBy("nombre").agg(
        F.max(F.struct("fecha", "bill_id", "unit_cost")).alias("last"))
    return best.select("nombre", F.col("last.fecha").alias("fecha"),
                       F.col("last.bill_id").alias("bill_id"),
                       F.col("last.unit_cost").alias("unit_cost"))


def bad_pages(spark: SparkSession, out: str) -> DataFrame:
    """Quarantined pages with their reason and whether a same-day retry recovered them."""
    verdicts = _table(spark, f"{out}/verdicts", VERDICTS)
    return quarantined(verdicts)
