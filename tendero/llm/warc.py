"""Web captures as WARC archives: writing pages, and joining records back to captures.

Each page becomes three records: the request, the response (or a revisit record, where
an earlier page holds the same payload) and metadata.  Request and metadata name the
response they belong to in ``WARC-Concurrent-To``.  Reading joins the records of any
archive through these identifiers into one nested row per capture.

Spark's text writer makes the files; they are ordinary gzip-compressed WARC 1.1.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.llm.common import stored, text_or_empty
from tendero.operators.spread import join_spread

#: Smaller payloads are stored each time: a revisit record would save nothing.
MIN_REVISIT_BYTES = 100
_EOL = "\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = ("record_id string, type string, concurrent_to string, target_uri string, "
           "payload_digest string, payload_bytes long, page_id long, intact boolean")


def _record(kind: str, record_id: Column, headers: dict[str, Column], content_type: str,
            *block: Column | str) -> Column:
    """One WARC record as text, without the line break that the writer adds."""
    body = F.concat(*[F.lit(b) if isinstance(b, str) else b for b in block])
    lines = [F.lit(f"WARC/1.1{_EOL}WARC-Type: {kind}{_EOL}WARC-Record-ID: "), record_id]
    for name, value in headers.items():
        lines += [F.lit(f"{_EOL}{name}: "), value]
    return F.concat(*lines, F.lit(f"{_EOL}Content-Type: {content_type}{_EOL}Content-Length: "),
                    F.octet_length(body).cast("string"), F.lit(_EOL * 2), body, F.lit(_EOL))


def write_archives(pages: DataFrame, path: str, pages_per_file: int = 1000) -> None:
    """Writes (page_id, url, html) rows as WARC files in a new folder ``path``.

    Of pages with equal payloads of ``MIN_REVISIT_BYTES`` or more, the smallest id
    gets the response and the others revisit it; rows that repeat that id are
    responses, too.  A null html is an empty payload.  White space and control
    characters in a URL are written as ``%20``.
    """
    html = text_or_empty("html")
    known = pages.select("page_id", F.regexp_replace(text_or_empty("url"), r"[\x00-\x20\x7f]", "%20")
                         .alias("url"), html.alias("html"), F.sha2(html, 256).alias("digest"))
    shared = stored(known.where(F.octet_length("html") >= MIN_REVISIT_BYTES)
                    .groupBy("digest").agg(F.count("*").alias("copies"),
                                           F.min("page_id").alias("first_page"))
                    .where("copies > 1"), "shared-payloads")
    now = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    marked = join_spread(known, shared, ["digest"], "copies", "page_id").withColumns({
        "revisit": F.col("first_page").isNotNull() & ~F.col("page_id").eqNullSafe(
            F.col("first_page")),
        "capture": F.uuid()})
    uri = F.when(F.col("url") == "", F.lit("about:blank")).otherwise(F.col("url"))
    own = {part: F.concat(F.lit("<urn:uuid:"), F.col("capture"), F.lit(f":{part}>"))
           for part in ("response", "request", "metadata")}
    about = {"WARC-Date": now, "WARC-Target-URI": uri}
    joined = about | {"WARC-Concurrent-To": own["response"]}
    digest = {"WARC-Payload-Digest": F.concat(F.lit("sha256:"), F.col("digest"))}
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_EOL}Content-Type: text/html; charset=utf-8{_EOL}"
                          "Content-Length: "), F.octet_length("html").cast("string"),
                    F.lit(_EOL * 2))
    http_type = "application/http; msgtype="
    capture = F.concat(
        F.when(F.col("revisit"), _record(
            "revisit", own["response"], about | digest | {"WARC-Profile": F.lit(_PROFILE)},
            f"{http_type}response", http))
        .otherwise(_record("response", own["response"], about | digest,
                           f"{http_type}response", http, F.col("html"))), F.lit(_EOL),
        _record("request", own["request"], joined, f"{http_type}request",
                "GET ", uri, f" HTTP/1.1{_EOL * 2}"), F.lit(_EOL),
        _record("metadata", own["metadata"], joined, "application/warc-fields",
                "page: ", F.coalesce(F.col("page_id").cast("string"), F.lit("")), _EOL))
    (marked.select(capture.alias("value")).write.option("lineSep", _EOL)
     .option("compression", "gzip").option("maxRecordsPerFile", pages_per_file).text(path))


def _records_of(content: bytes) -> Iterator[tuple]:
    at = 0
    while (end := content.find(b"\r\n\r\n", at)) >= 0:
        lines = content[at:end].decode("utf-8", "replace").split(_EOL)[1:]
        head = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        block = content[end + 4:end + 4 + int(head["content-length"])]
        at = end + 4 + len(block) + 4
        kind, page, size, intact = head["warc-type"], None, None, True
        digest = head.get("warc-payload-digest", "").removeprefix("sha256:") or None
        if kind in ("response", "revisit"):
            http, _, payload = block.partition(b"\r\n\r\n")
            if kind == "response":
                found = hashlib.sha256(payload).hexdigest()
                digest, intact, size = found, digest in (None, found), len(payload)
            else:
                fields = dict(f.lower().split(b":", 1) for f in http.split(b"\r\n")[1:])
                size = int(fields.get(b"content-length", 0))
        elif kind == "metadata":
            fields = dict(f.partition(b":")[::2] for f in block.split(b"\r\n"))
            page = int(fields[b"page"]) if fields.get(b"page", b"").strip() else None
        yield (head["warc-record-id"], kind, head.get("warc-concurrent-to"),
               head.get("warc-target-uri"), digest, size, page, intact)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in ``path``; payloads are checked, not returned."""
    columns = [field.split()[0] for field in _RECORD.split(", ")]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            for content in files["content"]:
                rows = list(_records_of(gzip.decompress(content)))
                yield pd.DataFrame(rows, columns=columns).astype(
                    {"payload_bytes": "Int64", "page_id": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInPandas(parse, _RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``response``, ``request``, ``metadata``, ``refers_to``.

    ``response`` is the response or revisit record.  ``refers_to`` is, for a revisit,
    the smallest page id among responses with its payload.  A capture without a
    request or metadata record has null there; records that name no known response
    are left out.
    """
    records = stored(records, "warc-records")
    fields = F.struct(*records.columns)
    main = records.where("type in ('response', 'revisit')").select(
        F.col("record_id").alias("capture"), fields.alias("response"))
    captures = main
    for part in ("request", "metadata"):
        side = records.where(F.col("type") == part).select(
            F.col("concurrent_to").alias("capture"), fields.alias(part))
        captures = captures.join(side, "capture", "left")
    captures = stored(captures.withColumn("digest", F.coalesce("response.payload_digest",
                                                               F.lit(""))), "warc-captures")
    answered = F.col("response.type") == "response"
    payloads = stored(captures.groupBy("digest").agg(
        F.count("*").alias("copies"),
        F.min(F.when(answered, F.col("metadata.page_id"))).alias("refers_to")), "warc-payloads")
    found = join_spread(captures, payloads, ["digest"], "copies", "capture")
    return found.withColumn("refers_to", F.when(~answered, F.col("refers_to"))).drop("digest")
