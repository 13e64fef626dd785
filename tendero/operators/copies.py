"""Choosing one copy per document.

The landed tables keep every fetched copy of a document: replays, later edited
versions and full repeats.  Loads that append use the earliest copy (first
write wins); reports on the current state use the latest one.

Both are a ``row_number`` window limited to 1, which Spark plans as a partial
``WindowGroupLimit`` before the shuffle: each map task already drops the
copies it can, so only about one row per id and task crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendero.sources.landed import with_doc_id


def pick_one(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where("_pick = 1").drop("_pick")


def earliest_copy(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per document id, the copy fetched first.

    Copies sharing an id and ``fetched_at`` are identical, so ties need no
    further order.
    """
    if key not in docs.columns:
        docs = with_doc_id(docs)
    return pick_one(docs, [key], [F.col("fetched_at").asc()])


def latest_copy(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per document id, the copy fetched last: the document's current state."""
    if key not in docs.columns:
        docs = with_doc_id(docs)
    return pick_one(docs, [key], [F.col("fetched_at").desc()])


def earliest_page_copy(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per document id, the copy on the earliest page: page fetched_at, then page_id."""
    return pick_one(docs, [key], [F.col("fetched_at").asc(), F.col("page_id").asc()])
