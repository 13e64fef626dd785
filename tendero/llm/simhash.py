"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Fingerprints at most ``max_distance`` bits apart are found through deletion
variants: a fingerprint is cut into so few segments that one of them differs in
at most one bit, and each segment is indexed once for every bit left out.  Two
near fingerprints then share at least one variant.

Documents with equal fingerprints are folded together first.  Inside a variant's
bucket only a tree of links is kept, not all pairs, since a group needs no more to
hold together.  Large buckets are cut into blocks, and each pair of blocks is
searched by a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendero.llm.common import stored, text_or_empty
from tendero.operators.components import link_components
from tendero.operators.spread import join_spread

SHINGLE_SEED = 42
_CHUNK = 1 << 16


def text_fingerprint(text: str, shingle_words: int = 3) -> int:
    """The signed 64-bit fingerprint of one text; a text without words has 0."""
    words = text.encode("utf-8", "surrogatepass").lower().split()  # bytes: ASCII only
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:len(words) - size + 1].tolist()
    ends = ends[size - 1:].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), _CHUNK):
        hashes = np.array([digest(joined[a:b], SHINGLE_SEED) for a, b in
                           zip(starts[at:at + _CHUNK], ends[at:at + _CHUNK])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(
            axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(starts), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """``text_fingerprint`` as a column expression."""
    @F.pandas_udf("long")
    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of_batches(text_or_empty(text))


def bucket_links(members: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """(member, root) links that hold together what is near in one bucket."""
    left, links = np.unique(np.asarray(members, np.int64)), []
    while len(left) > 1:
        root, left = left[0], left[1:]
        front = [root]
        while front and len(left):
            near = np.bitwise_count((left ^ front.pop()).view(np.uint64)) <= max_distance
            if near.any():
                found, left = left[near], left[~near]
                front.extend(found)
                links.extend((int(f), int(root)) for f in found)
    return links


def _variants(max_distance: int) -> str:
    """SQL for the array of hashed one-bit-left-out segments of column ``fingerprint``."""
    segments = max_distance // 2 + 1
    edges = [64 * i // segments for i in range(segments + 1)]
    parts = []
    for k, (low, high) in enumerate(zip(edges, edges[1:])):
        mask = (1 << (high - low)) - 1
        segment = f"shiftrightunsigned(fingerprint, {low})"
        if segments > 1:
            segment = f"({segment} & {mask}L)"
        parts.append(f"transform(sequence(0, {high - low - 1}), "
                     f"i -> xxhash64({k}, i, {segment} & ~shiftleft(1L, i)))")
    return f"concat({', '.join(parts)})"


def near_links(fingerprints: DataFrame, max_distance: int = 3,
               block: int = 4096) -> DataFrame:
    """Links (member, root) that join all ``fingerprint`` values within ``max_distance``.

    ``fingerprints`` is a stored table of distinct values.
    """
    variants = fingerprints.select("fingerprint", F.explode(F.expr(_variants(max_distance)))
                                   .alias("variant"))
    shared = variants.groupBy("variant").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / block).cast("int")
    # Spark takes the exploded variants for as small as the fingerprints they come from and
    # would gather them in the driver to broadcast them; a merge join never does.
    placed = variants.join(shared.hint("merge"), "variant").withColumn("blocks", blocks).withColumn(
        "own", F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    groups = met.groupBy("variant", F.least("own", "other").alias("a"),
                         F.greatest("own", "other").alias("b")).agg(
        F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)

    @F.pandas_udf("array<struct<member:long,root:long>>")
    def linked(buckets: pd.Series) -> pd.Series:
        return pd.Series([[{"member": m, "root": r} for m, r in bucket_links(b, max_distance)]
                          for b in buckets], dtype="object")

    return groups.select(F.explode(linked("members")).alias("link")).select("link.*").distinct()


def near_duplicate_groups(docs: DataFrame, max_distance: int = 3, shingle_words: int = 3,
                          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest id that can be reached over fingerprints at
    most ``max_distance`` bits apart.  Null and blank texts share fingerprint zero
    and are linked like any other.  Repeated rows come back as often as they were
    given.  Rows without an id take part; a group of such rows only has a null
    ``component_id``.
    """
    prints = stored(docs.select(F.col(id_column).alias("_id"), fingerprint(
        F.col(text_column), shingle_words).alias("fingerprint")), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(
        F.min("_id").alias("first_id"), F.count("*").alias("copies")), "distinct-fingerprints")
    links = stored(near_links(distinct, max_distance), "fingerprint-links")
    # Tables with a row per fingerprint grow with the documents, but their files are small
    # enough for Spark to gather them in the driver: merge joins keep them out of it.
    ends = links.union(links.select("root", "root").distinct())
    labels = link_components(ends, "member", "root").withColumnRenamed("member", "fingerprint")
    labelled = distinct.join(labels.hint("merge"), "fingerprint")
    groups = stored(labelled.groupBy("label").agg(
        F.min("first_id").alias("group_id"), F.count("*").alias("members")), "print-groups")
    grouped = join_spread(labelled, groups, ["label"], "members", "fingerprint", large=True)
    lookup = stored(distinct.join(grouped.select("fingerprint", "group_id").hint("merge"),
                                  "fingerprint", "left")
                    .select("fingerprint", "copies",
                            F.coalesce("group_id", "first_id").alias("component_id")),
                    "print-components")
    return join_spread(prints, lookup, ["fingerprint"], "copies", "_id",
                       large=True).withColumnRenamed("_id", id_column)
