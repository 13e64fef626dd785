"""Rerun-safe appends and merges into stored tables.

Parquet has no transactions, so both operations are written to be safe to
rerun after a failure: an append adds only keys not stored yet, and a merge
rewrites only the partitions it touches, from a checkpointed copy, with
dynamic partition overwrite.  Both assume a single writer per table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.operators.copies import pick_one
from tendero.sources.stored import read_line_table_or_none


def id_range(df: DataFrame, key: str = "doc_id") -> tuple[int | None, int | None]:
    """Smallest and largest ``key`` of a batch: a one-row aggregate."""
    row = df.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).collect()[0]
    return row["lo"], row["hi"]


def append_absent(spark: SparkSession, new_rows: DataFrame, path: str, ddl: str,
                  keys: Sequence[str] = ("doc_id", "line_no")) -> int:
    """Append the rows of ``new_rows`` whose ``keys`` are not stored at ``path`` yet.

    The stored table is clustered by doc_id, so the anti-join reads it only
    inside the batch's id range: the range is pushed to the Parquet scan as
    literal bounds and row groups outside it are skipped.  The new rows are worked
    out once, into a checkpoint.  Returns the number of rows appended.
    """
    batch = new_rows.dropDuplicates(list(keys)).checkpoint(eager=True)
    lo, hi = id_range(batch)
    if lo is None:
        return 0
    stored = read_line_table_or_none(spark, path, ddl)
    if stored is not None:
        nearby = stored.where(F.col("doc_id").between(lo, hi)).select(*keys)
        batch = batch.join(nearby, list(keys), "left_anti")
    added = batch.count()
    if added:
        (batch.repartitionByRange("doc_id").sortWithinPartitions(*keys)
         .write.mode("append").parquet(path))
    return added


def latest_versions(candidates: DataFrame, key: str, order: Sequence[F.Column]) -> DataFrame:
    """Per ``key``, the candidate first by ``order`` (the winning version)."""
    return pick_one(candidates, [key], list(order))


def merged_lines(table: DataFrame) -> DataFrame:
    """The lines of a merged table, without the rows that mark its blocks."""
    return table.where(F.col("doc_id").isNotNull())


def merge_by_document(spark: SparkSession, table: str, versions: str,
                      candidates: DataFrame, order: Sequence[F.Column],
                      build_lines: Callable[[DataFrame], DataFrame], lines_ddl: str,
                      block_size: int = 100_000) -> None:
    """Merge candidate document versions into a line table partitioned by id block.

    ``versions`` stores, per doc_id, the version whose lines the table holds
    (documents without lines included, so a later empty version still wins).
    A candidate replaces the stored version only when it sorts first by
    ``order``; ties keep the stored one, so a rerun changes nothing.  Only the
    blocks of changed documents are rewritten.  Each rewritten block also gets a row
    without a doc_id, since an overwrite leaves a block alone that it has no rows for;
    read the table through ``merged_lines``.
    """
    vcols = ["doc_id", "fetched_at", "src", "page_id"]
    # Kept, since candidates can be costly to work out: pages are parsed for them.
    best = latest_versions(candidates, "doc_id", order).where("doc_id is not null").withColumn(
        "block", F.floor(F.col("doc_id") / block_size).cast("bigint")).checkpoint(eager=True)
    stored_v = read_line_table_or_none(
        spark, versions, "doc_id bigint, fetched_at timestamp_ntz, src int, page_id bigint, "
        "block bigint")
    if stored_v is not None:
        contenders = best.select(*vcols, F.lit(1).alias("_new")).unionByName(
            stored_v.select(*vcols, F.lit(0).alias("_new")))
        won = pick_one(contenders, ["doc_id"], [*order, F.col("_new").asc()])
        changed_ids = won.where(F.col("_new") == 1).select("doc_id")
        changed = best.join(changed_ids, "doc_id", "left_semi").checkpoint(eager=True)
    else:
        changed = best
    blocks = changed.select("block").distinct()
    new_lines = build_lines(changed).withColumn(
        "block", F.floor(F.col("doc_id") / block_size).cast("bigint"))
    new_versions = changed.select(*vcols, "block")
    stored_lines = read_line_table_or_none(spark, table, f"{lines_ddl}, block bigint")
    for stored, name in ((stored_lines, "lines"), (stored_v, "versions")):
        if stored is None:
            continue
        kept = stored.join(blocks, "block", "left_semi").join(
            changed.select("doc_id"), "doc_id", "left_anti")
        if name == "lines":
            new_lines = merged_lines(kept).unionByName(new_lines).unionByName(
                blocks, allowMissingColumns=True)
        else:
            new_versions = kept.unionByName(new_versions)
    # Materialise before overwriting: the rewritten blocks are read from these copies.
    if stored_lines is not None:
        new_lines = new_lines.checkpoint(eager=True)
    if stored_v is not None:
        new_versions = new_versions.checkpoint(eager=True)
    for df, path in ((new_lines, table), (new_versions, versions)):
        (df.repartition("block").sortWithinPartitions("doc_id")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("block").parquet(path))
