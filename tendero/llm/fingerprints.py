"""Document fingerprints from closed syncmers.

A closed syncmer is a run of words whose smallest inner part, by hash, lies at
either end of the run.  Whether a run is chosen depends on its own words alone, so
two texts choose the same anchors wherever they share a passage, whatever surrounds
it.  The fingerprint keeps the smallest anchor hashes, which estimates the share of
anchors that two texts have in common.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendero.llm.common import bound, text_or_empty

RUN_WORDS = 3
SKETCH_SIZE = 64


def syncmers(text: Column) -> Column:
    """The text's anchors in order: array of (position in words, hash of 32 bits).

    A text of which no run is chosen is one anchor; one without words has none.
    """
    return bound(_word_hashes(text), lambda hashes: _anchors(hashes, positions=True))


def _word_hashes(text: Column) -> Column:
    words = F.array_remove(F.split(text_or_empty(text), "[ \\t-\\r]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _anchors(hashes: Column, positions: bool) -> Column:
    runs = F.size(hashes) - RUN_WORDS + 1

    def anchor(at: Column) -> Column:
        first, inner, last = (F.get(hashes, at + i) for i in range(RUN_WORDS))
        value = F.shiftrightunsigned(F.xxhash64(first, inner, last), 32)
        chosen = F.least(first, last) <= inner
        return F.when(chosen, F.struct(at.alias("position"), value.alias("hash"))
                      if positions else value)

    whole = F.shiftrightunsigned(F.xxhash64(hashes), 32)
    short = F.array(F.struct(F.lit(0).alias("position"), whole.alias("hash"))
                    if positions else whole)
    found = F.array_compact(F.transform(F.sequence(F.lit(0), runs - 1), anchor))
    return (F.when(F.size(hashes) == 0, F.slice(short, 1, 0))
            .when(runs < 1, short)
            .otherwise(bound(found, lambda f: F.when(F.size(f) == 0, short).otherwise(f))))


def sketch(text: Column) -> Column:
    """The smallest ``SKETCH_SIZE`` distinct anchor hashes of a text."""
    anchors = bound(_word_hashes(text), lambda hashes: _anchors(hashes, positions=False))
    return F.slice(F.sort_array(F.array_distinct(anchors)), 1, SKETCH_SIZE)


def fingerprint_text(sketch_column: Column) -> Column:
    """A sketch as text: eight hex digits for each hash."""
    return F.lower(F.array_join(F.transform(
        sketch_column, lambda h: F.lpad(F.hex(h), 8, "0")), ""))


def likeness(left: Column, right: Column) -> Column:
    """The estimated share of anchors that two sketches' texts have in common, 0 to 1.

    Two texts without words are alike; a text without words is unlike any other.
    """
    union = F.slice(F.sort_array(F.array_union(left, right)), 1, SKETCH_SIZE)

    def shared(union: Column) -> Column:
        both = F.size(F.array_intersect(union, F.array_intersect(left, right)))
        return F.when(F.size(union) == 0, 1.0).otherwise(2 * both / (F.size(union) + both))

    return bound(union, shared)


def with_next(docs: DataFrame, columns: list[str], id_column: str = "doc_id",
              rows_per_bucket: int = 2000, most_buckets: int = 10_000) -> DataFrame:
    """``docs`` plus ``next_*`` for each of ``columns``: its value in the next document.

    Documents follow each other by descending id, and the first follows the last.  Ids
    are cut into ranges of about ``rows_per_bucket`` rows, each ordered on its own;
    the first document of a range is also lent to the range before it.  There are at
    most ``most_buckets`` ranges (larger ones in a larger table), so that the list of
    first documents, which is broadcast, stays small.  Rows that
    repeat an id follow each other in the order of ``columns``; rows without an id
    come last.
    """
    key = F.coalesce(F.col(id_column), F.lit(-(1 << 63)))
    keyed = docs.withColumns({"_key": key, "_value": key.cast("double")})
    rows = docs.count()
    parts = min(most_buckets, max(1, -(-rows // rows_per_bucket)))
    cuts = (keyed.select("_value").stat.approxQuantile(
        "_value", [i / parts for i in range(1, parts)], 0.2 / parts) if parts > 1 else [])
    splits = [float("-inf"), *sorted(set(cuts)), float("inf")]
    if len(splits) > 2:
        bucketed = Bucketizer(splits=splits, inputCol="_value", outputCol="_range")
        keyed = bucketed.transform(keyed)
    else:
        keyed = keyed.withColumn("_range", F.lit(0.0))
    # One row for each range: its first key, lent to the range before, or to the last.
    heads = keyed.groupBy("_range").agg(F.max("_key").alias("_key"))
    order = Window.orderBy(F.desc("_range"))
    before = F.lag("_range").over(order)
    last = F.last("_range").over(order.rowsBetween(Window.unboundedPreceding,
                                                   Window.unboundedFollowing))
    lent = heads.select("_key", F.coalesce(before, last).alias("_lent_to"),
                        before.isNull().alias("_wraps"))
    both = keyed.join(F.broadcast(lent), "_key", "left").withColumn("_place", F.explode(F.when(
        F.col("_lent_to").isNull(),
        F.array(F.struct(F.col("_range").alias("range"), F.lit(0).alias("guest"))))
        .otherwise(F.array(
            F.struct(F.col("_range").alias("range"), F.lit(0).alias("guest")),
            F.struct(F.col("_lent_to").alias("range"), F.lit(1).alias("guest"))))))
    within = Window.partitionBy("_place.range").orderBy("_place.guest", F.desc("_key"), *columns)
    return (both.withColumns({f"next_{c}": F.lead(c).over(within) for c in columns})
            .where("_place.guest = 0")
            .drop("_key", "_value", "_range", "_lent_to", "_wraps", "_place"))


def compare_with_edits(docs: DataFrame, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """How well fingerprints recognise a text whose last third was replaced.

    The last ``n_chars // 3`` characters give way to as many from the start of the
    next document.  Per row: the id, ``n_chars``, ``edited`` (the edited text), its and
    the text's own sketch, and the likeness of the text to its edited form and to the
    next document.  Null texts count as empty.
    """
    own = docs.select(F.col(id_column), text_or_empty(text_column).alias("text"))
    own = own.withColumn("sketch", sketch(F.col("text")))
    paired = with_next(own, ["text", "sketch"], id_column)
    length = F.length("text")
    third = F.floor(length / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - third),
                      F.substring("next_text", F.lit(1), third))
    changed = paired.select(id_column, length.cast("long").alias("n_chars"),
                            edited.alias("edited"), "sketch", "next_sketch")
    return changed.withColumn("edited_sketch", sketch(F.col("edited"))).withColumns({
        "near_edited": likeness(F.col("sketch"), F.col("edited_sketch")),
        "near_next": likeness(F.col("sketch"), F.col("next_sketch")),
    })
