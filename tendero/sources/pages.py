"""The API page log: one row per HTTP response a load received.

Bodies are parsed once into Spark's VARIANT type.  A page is checked in order,
and the first failing rule is its quarantine reason:

``http_error``   the status is not 200;
``blank``        the body is null or only white space;
``malformed``    the body is not valid JSON (for example, cut off);
``not_documents`` neither an array nor an object whose ``data`` is an array;
``no_ids``       an element lacks an id holding an integer (JSON text or number).

``[]`` passes and holds no documents.  Documents of a usable page are typed
with the declared schema of the page's resource: dates and timestamps given as
text and amounts given as numbers take their column types, and fields absent
from a document (such as ``seller``) are null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendero.schemas import DOCUMENT_FIELDS, struct_of

_INTEGER_TEXT = r"^-?[0-9]+$"


def _documents_array(v: Column) -> Column:
    return F.coalesce(
        F.try_variant_get(v, "$[0]", "array<variant>"),
        F.try_variant_get(v, "$[0].data", "array<variant>"),
    )


def _element_id_text(e: Column) -> Column:
    return F.try_variant_get(e, "$.id", "string")


def classify_pages(pages: DataFrame) -> DataFrame:
    """Add ``docs`` (array of VARIANT, null unless usable), ``reason``, ``usable`` and
    ``metadata_total``; the raw ``body`` is dropped."""
    # The parser ignores what follows a closed value.  Only a body that is one value leaves
    # its own length, set behind it, as the second and last element.
    size = F.length("body")
    wrapped = F.try_parse_json(F.concat(F.lit("["), "body", F.lit(","), size, F.lit("]")))
    v = F.when((F.try_variant_get(wrapped, "$[1]", "int") == size)
               & F.try_variant_get(wrapped, "$[2]", "variant").isNull(), wrapped)
    parsed = pages.withColumn("_v", v).withColumn("_arr", _documents_array(F.col("_v")))
    ids_ok = F.forall("_arr", lambda e: F.coalesce(
        _element_id_text(e).rlike(_INTEGER_TEXT), F.lit(False)))
    blank = F.col("body").isNull() | (F.regexp_replace("body", r"\s", "") == "")
    reason = (
        F.when(F.col("http_status") != 200, "http_error")
        .when(blank, "blank")
        .when(F.col("_v").isNull(), "malformed")
        .when(F.col("_arr").isNull(), "not_documents")
        .when(~ids_ok, "no_ids")
    )
    # The raw body and parsed value are dropped: checkpoints of classified pages
    # then hold each document once, as the typed-on-demand ``docs`` array.
    return (parsed.withColumn("reason", reason)
            .withColumn("usable", F.col("reason").isNull())
            .withColumn("docs", F.when(F.col("usable"), F.col("_arr")))
            .withColumn("metadata_total", _metadata_total(F.col("_v")))
            .drop("body", "_v", "_arr"))


def _metadata_total(v: Column) -> Column:
    text = F.try_variant_get(v, "$[0].metadata.total", "string")
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("bigint"))


def quarantined(classified: DataFrame) -> DataFrame:
    """Pages failing a rule, with the reason and whether a same-day retry recovered them.

    A retry is a page with the same resource, start and with_metadata, fetched
    later on the same calendar date, that passes every rule.
    """
    bad = classified.where(~F.col("usable"))
    good = classified.where(F.col("usable")).select(
        "resource", "start", "with_metadata", F.col("fetched_at").alias("retry_at"))
    cond = ((bad["resource"] == good["resource"]) & (bad["start"] == good["start"])
            & (bad["with_metadata"] == good["with_metadata"])
            & (good["retry_at"] > bad["fetched_at"])
            & (F.to_date(good["retry_at"]) == F.to_date(bad["fetched_at"])))
    recovered = bad.join(good, cond, "left_semi").select("page_id").withColumn(
        "recovered", F.lit(True))
    out = bad.select("page_id", "resource", "start", "fetched_at", "http_status", "reason")
    return out.join(recovered, "page_id", "left").select(
        "page_id", "resource", "start", "fetched_at", "http_status", "reason",
        F.coalesce(F.col("recovered"), F.lit(False)).alias("recovered"))


def broken_pages(classified: DataFrame) -> DataFrame:
    """Status-200 pages without usable documents that no retry on the same date made good.

    Blank bodies are allowed.  A page cut off or garbled in transit that a retry
    fetched correctly loses nothing; any other such page would silently drop documents.
    """
    return quarantined(classified).where(
        (F.col("http_status") == 200) & (F.col("reason") != "blank") & ~F.col("recovered"))


def check_usable(classified: DataFrame, resource: str) -> None:
    """Fail the load of ``resource`` if one of its pages is broken."""
    bad = broken_pages(classified.where(F.col("resource") == resource))
    first = bad.select("page_id", "reason").limit(1).collect()
    if first:
        raise ValueError(
            f"unusable {resource} page {first[0]['page_id']}: {first[0]['reason']}")


def page_document_dates(classified: DataFrame, resource: str) -> DataFrame:
    """``doc_id`` and ``date`` of every page document; nothing else is typed."""
    docs = classified.where((F.col("resource") == resource) & F.col("usable")).select(
        F.explode("docs").alias("e"))
    return docs.select(_element_id_text(F.col("e")).cast("bigint").alias("doc_id"),
                       F.try_variant_get("e", "$.date", "date").alias("date"))


def page_documents(classified: DataFrame, resource: str) -> DataFrame:
    """Typed documents of usable pages of one resource.

    Columns: the resource's document fields, ``doc_id``, ``page_id``,
    ``fetched_at`` (the page's), ``page_pos`` and ``content`` (the document as
    canonical JSON, for comparing versions).
    """
    schema = DOCUMENT_FIELDS[resource]
    docs = classified.where((F.col("resource") == resource) & F.col("usable")).select(
        "page_id", "fetched_at", F.posexplode("docs").alias("page_pos", "e"))
    typed = docs.select(
        "page_id", "fetched_at", "page_pos",
        F.try_variant_get("e", "$", f"struct<{_ddl_to_struct(schema)}>").alias("d"),
        _element_id_text(F.col("e")).cast("bigint").alias("doc_id"),
        F.to_json("e").alias("content"),
    )
    fields = [f.name for f in struct_of(schema).fields]
    return typed.select(*[F.col(f"d.{f}").alias(f) for f in fields],
                        "doc_id", "page_id", "fetched_at", "page_pos", "content")


def _ddl_to_struct(ddl: str) -> str:
    """A column-list DDL as the inside of a struct type."""
    return ",".join(f"`{f.name}`:{f.dataType.simpleString()}" for f in struct_of(ddl).fields)


def source_totals(classified: DataFrame) -> DataFrame:
    """Collection sizes from count probes: status 200 and an integer ``metadata.total``."""
    return classified.where(
        (F.col("http_status") == 200) & F.col("metadata_total").isNotNull()).select(
        "page_id", "resource", "fetched_at", F.col("metadata_total").alias("total"))


def page_offsets(classified: DataFrame) -> DataFrame:
    """Offsets 0, L, 2L, ... below N for each count probe with total N and page size L."""
    probes = source_totals(classified.where(F.col("with_metadata"))).join(
        classified.select("page_id", "page_limit"), "page_id", "inner").where(
        (F.col("total") > 0) & (F.col("page_limit") > 0))
    starts = F.sequence(F.lit(0).cast("bigint"), F.col("total") - 1,
                        F.col("page_limit").cast("bigint"))
    return probes.select("page_id", "resource", F.explode(starts).alias("start"))
