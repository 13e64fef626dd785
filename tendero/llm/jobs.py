"""The corpus jobs with their production settings: each reads whole tables.

Every job is ``(spark, tables_folder) -> DataFrame`` and returns digests of what its
operator made, so that results can be compared between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.llm import (
    filter_audit,
    fingerprints,
    jaccard_join,
    kneser_ney,
    line_dedup,
    maxent,
    mixing,
    neighbours,
    packing,
    simhash,
    toxicity,
    warc,
)
from tendero.llm.common import stored, text_or_empty
from tendero.session import work_dir

#: Powers applied to natural token shares: below 1 lifts small sources and languages.
MIX_TEMPERATURES = {"source": 0.7, "lang": 0.7, "topic": 0.9}


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def shared_line_removal(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without lines that ten or more documents share."""
    kept = line_dedup.drop_shared_lines(_documents(spark, tables).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near duplicates."""
    groups = simhash.near_duplicate_groups(_documents(spark, tables))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
                         .alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents a mix with lifted small sources and languages keeps, and how likely."""
    mixed = mixing.mix_to_targets(_documents(spark, tables), MIX_TEMPERATURES)
    return mixed.select("doc_id", "source", "lang", "topic", "tokens", "keep_probability", "kept")


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how near they are."""
    compared = fingerprints.compare_with_edits(_documents(spark, tables))
    return compared.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.fingerprint_text(F.col("sketch")).alias("fingerprint"),
        fingerprints.fingerprint_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        "near_edited", "near_next")


def tokenizer_file() -> str:
    """The word-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens."""
    pieces = packing.token_pieces(_documents(spark, tables), tokenizer_file())
    return packing.pack_pieces(pieces)


def page_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Every page's capture, as read back from the WARC archives written for it."""
    archives = work_dir(spark, "archives")
    warc.write_archives(spark.read.parquet(f"{tables}/pages.parquet"), archives)
    captures = warc.assemble_captures(warc.read_records(spark, archives))
    return captures.select(F.col("metadata.page_id").alias("page_id"), "response.payload_bytes",
                           "response.payload_digest", F.col("response.type").alias("record_type"),
                           "refers_to")


#: Labelled documents that the toxicity grammar learns from, at most (on average).
TOXICITY_SAMPLE = 20_000
TOXIC_FROM = 0.7


def _remainder(count: int) -> Column:
    """A document's fixed place among ``count`` folds, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % count, F.lit(0))


def toxicity_model(spark: SparkSession, tables: str) -> toxicity.ToxicityModel:
    """The grammar's weights, learned from the labelled documents outside fold 1 of 3."""
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(
        (_remainder(3) != 1) & F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
    share = min(1.0, TOXICITY_SAMPLE / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    # The sample's size is bounded, whatever the tables': it may be broadcast.
    labelled = _documents(spark, tables).select("doc_id", "text").join(
        F.broadcast(chosen.select("doc_id", "toxic")), "doc_id")
    return toxicity.fit_toxicity(labelled)


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's toxicity score and whether it counts as toxic."""
    model = toxicity_model(spark, tables)
    scored = _documents(spark, tables).select(
        "doc_id", (_remainder(3) == 1).alias("held_out"),
        toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def _with_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is among the distinct ``ids``, without moving their texts.

    A bitmap of the ids' hashes, of bounded size, finds them and a few others, whose ids
    are then worked out and left out.
    """
    size = min(1 << 27, max(1 << 15, 1 << (64 * ids.count()).bit_length()))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(size))
    part, at = F.shiftright(place, 15).alias("part"), place % 32768
    bits = ids.groupBy(part).agg(F.bitmap_construct_agg(at).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10)
    near = documents.withColumn("part", part).join(F.broadcast(bits), "part").where(
        F.getbit(byte.cast("int"), (at % 8).cast("int")) == 1).select(documents.columns)
    others = stored(near.select("doc_id").distinct().join(ids, "doc_id", "left_anti"), "other-ids")
    return near.join(others, "doc_id", "left_anti").where("doc_id is not null")


def text_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's perplexity under trusted text and whether to keep it.

    All trusted documents are counted, and all set the limits, each without its own counts.
    """
    documents = _documents(spark, tables).select("doc_id", "lang", "text")
    trusted = spark.read.parquet(f"{tables}/labels.parquet").where("quality = 1").select(
        "doc_id").where("doc_id is not null").distinct()
    model = kneser_ney.fit_kneser_ney(_with_ids(documents, trusted))
    scored = stored(kneser_ney.score_perplexity(documents, model), "perplexities")
    known = scored.join(trusted.withColumn("trusted", F.lit(True)), "doc_id", "left").withColumn(
        "perplexity", F.when(F.col("trusted"), F.col("left_out")).otherwise(F.col("perplexity")))
    judged = kneser_ney.judge_quality(known, F.col("trusted"))
    return judged.select("doc_id", "lang", "perplexity", "max_perplexity", "keep")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return neighbours.nearest(spark.read.parquet(f"{tables}/embeddings.parquet"),
                              F.col("vec_id") % 20 == 0)


def text_probabilities(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's log10 probability, learned from those outside fold 2 of 7."""
    scored = maxent.score_texts(_documents(spark, tables), _remainder(7) != 2)
    return scored.withColumn("training", ~F.col("training")).withColumnRenamed(
        "training", "held_out")


def filter_interplay(spark: SparkSession, tables: str) -> DataFrame:
    """What five common text filters remove from each source, in every order of the five.

    A: under 200 words; B: under half of the words are distinct; C: over 2 % capitals;
    D: mark-up characters; E: a text that a row with a smaller id has.  Rows without an id
    count as the largest ids.  Rows that repeat an id and text fail E only together.
    """
    text, words = text_or_empty("text"), F.col("words")
    read = _documents(spark, tables).select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"),
        F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)).alias("words"))
    judged = stored(read.select(
        "doc_id", "part", F.sha2("text", 256).alias("content"), filter_audit.failed_filters([
            F.size(words) < 200,
            F.size(F.array_distinct(words)) * 100 < F.size(words) * 50,
            F.regexp_count("text", F.lit("[A-Z]")) * 100 > F.length("text") * 2,
            F.col("text").rlike(r"[#$%&*|]"),
        ]).alias("own_fails")), "judged-documents")
    first = judged.groupBy("content").agg(F.min("doc_id").alias("first_id")).withColumn(
        "is_first", F.lit(True))
    labels = spark.read.parquet(f"{tables}/labels.parquet").groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good_lost"),
        F.bool_or(F.col("toxic") == 1).alias("toxic_lost"))
    rows = (judged.join(first, (judged["content"] == first["content"])
                        & judged["doc_id"].eqNullSafe(first["first_id"]), "left")
            .join(labels, "doc_id", "left")
            .withColumn("fails", F.col("own_fails") + F.when(F.col("is_first"), 0).otherwise(16)))
    edges = filter_audit.lattice_edges(rows, 5, losses=["good_lost", "toxic_lost"])
    return filter_audit.order_steps(edges, "ABCDE").select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
        "good_lost", "toxic_lost", "shapley")


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's group of those that share 85 % of their four-word shingles."""
    return jaccard_join.similar_documents(_documents(spark, tables))
