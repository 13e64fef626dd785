"""Dropping lines that many documents share: menus, notices, licence headers.

Lines are normalised and hashed, the distinct documents of each hash are
counted, and every document is put together again from the positions of the
lines whose hash stays below the threshold.  Only hashes, positions and ids are
exploded and grouped; a text moves once, to meet the positions it loses.

Lines are told apart by a 64-bit hash of their normalised form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendero.llm.common import WHITE_SPACE, ascii_lower, bound, stored, text_or_empty
from tendero.operators.spread import join_spread


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.btrim(ascii_lower(line), F.lit(WHITE_SPACE)))


def drop_shared_lines(docs: DataFrame, min_documents: int = 10, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """``docs`` with shared lines removed from the text, plus ``n_lines`` and ``n_dropped``.

    A line is shared if at least ``min_documents`` distinct ids hold it, compared
    without surrounding white space and with A-Z lower-cased.  Blank lines always
    stay.  A null or empty text has one empty line and comes back empty.  Rows that
    repeat an id count as one document and lose the same lines; rows without an id
    count together as one document.  Existing columns named ``n_lines`` or
    ``n_dropped`` are replaced.
    """
    text = text_or_empty(docs[text_column])
    hashes = stored(docs.select(
        docs[id_column].alias("_id"), F.xxhash64(text).alias("_text"),
        F.transform(F.split(text, "\n"), _line_hash).alias("_lines")), "line-hashes")
    # Rows that repeat an id can differ in text, so positions belong to both together.
    lines = hashes.select("_id", "_text", F.posexplode("_lines").alias("_at", "_line")).where(
        F.col("_line") != F.xxhash64(F.lit("")))
    shared = stored(
        lines.groupBy("_line").agg(F.count_distinct(F.struct("_id")).alias("_n"),
                                   F.count("*").alias("_rows"))
        .where(F.col("_n") >= min_documents)
        .select("_line", "_rows", F.lit(True).alias("_shared")), "shared-lines")
    lost = (join_spread(lines, shared, ["_line"], "_rows", "_id").where("_shared")
            .groupBy("_id", "_text").agg(F.collect_set("_at").alias("_lost")))

    def rest(before: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(before) - 1), lost["_lost"])
        return F.array_join(F.transform(places, lambda at: F.get(before, at)), "\n")

    before = F.split(text, "\n")
    results = {
        text_column: F.when(lost["_lost"].isNull(), text).otherwise(bound(before, rest)),
        "n_lines": F.size(before).cast("long"),
        "n_dropped": F.coalesce(F.size(lost["_lost"]), F.lit(0)).cast("long"),
    }
    columns = {**{c: docs[c] for c in docs.columns}, **results}
    return docs.join(lost, docs[id_column].eqNullSafe(lost["_id"])
                     & (F.xxhash64(text) == lost["_text"]), "left").select(
        *[value.alias(name) for name, value in columns.items()])
