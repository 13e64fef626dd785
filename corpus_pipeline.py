"""The corpus pipeline: from raw documents to packed training sequences.

Each stage reads what the one before it kept and, but for the last, hands on rows with
the columns of the documents table.  Results between stages are written as Parquet, so
that a stage can be run again by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.llm import jobs, line_dedup, mixing, packing, simhash, toxicity
from tendero.llm.common import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the toxicity grammar doesn't reject."""
    model = jobs.toxicity_model(spark, tables)
    return docs.where(toxicity.toxicity(F.col("text"), model) < jobs.TOXIC_FROM)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without lines that ten or more of them share; ``n_chars`` follows."""
    kept = line_dedup.drop_shared_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The row with the smallest id of each group of near duplicates.

    Rows are told apart by a key of their own, since ids can be missing or shared by
    different texts.  A row without an id is kept only if no row of its group has one.
    """
    keyed = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed-documents")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    groups = simhash.near_duplicate_groups(keyed.select(place.alias("place"), "text"),
                                           id_column="place")
    first = groups.where("place = component_id").select("place._row")
    return keyed.join(first.hint("merge"), "_row", "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """A sample in which small sources and languages weigh more than they did."""
    return mixing.mix_to_targets(docs, jobs.MIX_TEMPERATURES).where("kept").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents' places in training sequences of 2,048 tokens."""
    return packing.pack_pieces(packing.token_pieces(docs, jobs.tokenizer_file()))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages, one after another, over the documents in ``tables``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
