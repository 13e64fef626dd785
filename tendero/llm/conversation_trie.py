"""The tree of conversation prefixes: which conversations begin alike, and for how long.

The tree is kept as a z-fast trie.  A table row is a compacted edge: the turns between
one branching point and the next.  Each edge can be found by its handle, the digest of
its prefix at the 2-fattest depth it covers (the depth divisible by the largest power of
two), so a conversation finds the place where it leaves the trie by a binary search over
depths, one equality join a step.  Conversations go in by batches: of those that leave
the trie at one place by the same next turn, one brings its remaining turns as a new
edge, and the others go on from there in the next batch.  As the one is drawn by hash,
the number of batches grows with the logarithm of the conversations, not with their
length.  Afterwards totals rise from the leaves by pointer doubling, and every edge is
expanded into the nodes it stands for.

Prefixes are told apart by a chained 64-bit hash of their turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendero.llm.common import stored
from tendero.operators.copies import pick_one

#: Stands for the empty prefix.
ROOT = 0
TURNS = "array<struct<digest:long,bytes:long,total:long>>"
NO_ENDS = hashlib.sha256(b"").hexdigest()


def whole_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: its ``turns`` (role, text) by ``turn``, null first.

    Turns that share a number are ordered by role, then text.  Null roles and texts are
    empty.  Rows without a ``conv_id`` belong to no conversation and are left out.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    return turns.where("conv_id is not null").groupBy("conv_id").agg(
        F.transform(F.sort_array(F.collect_list(turn)),
                    lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
        .alias("turns"))


def _prefixes(turns: Column) -> Column:
    """Per turn: the digest of the prefix that it ends, its bytes and those of the prefix."""
    def longer(so_far: Column, turn: Column) -> Column:
        last = F.try_element_at(so_far, F.lit(-1))
        size = F.octet_length(turn["text"]).cast("long")
        return F.concat(so_far, F.array(F.struct(
            F.xxhash64(F.coalesce(last["digest"], F.lit(ROOT).cast("long")), turn["role"],
                       turn["text"]).alias("digest"),
            size.alias("bytes"), (F.coalesce(last["total"], F.lit(0)) + size).alias("total"))))

    return F.aggregate(turns, F.array().cast(TURNS), longer)


def _digest(depth: Column) -> Column:
    """The digest of a conversation's first ``depth`` turns."""
    return F.when(depth == 0, F.lit(ROOT).cast("long")).otherwise(
        F.get("path", depth - 1)["digest"])


def fattest(low: Column, high: Column) -> Column:
    """The 2-fattest number in (low, high], for low < high."""
    cleared = F.length(F.bin(low.bitwiseXOR(high))) - 1
    return F.call_function("shiftleft", F.call_function("shiftright", high, cleared), cleared)


def _edges(rows: DataFrame) -> DataFrame:
    """``rows`` (``up``, ``parent``, ``edge``) with the depth, the digests and the handle."""
    sized = rows.withColumn("depth", F.col("up") + F.size("edge"))
    return sized.select(
        "up", "depth", "parent", "edge", F.get("edge", F.lit(0))["digest"].alias("first"),
        F.element_at("edge", -1)["digest"].alias("extent"),
        F.get("edge", fattest(F.col("up"), F.col("depth")) - F.col("up") - 1)["digest"]
        .alias("handle"))


def locate(trie: DataFrame, paths: DataFrame, steps: int) -> DataFrame:
    """``paths`` with ``at``, the depth of the deepest branching point that they reach.

    The search begins at the ``at`` that a path brings along.  ``steps`` is the number of
    binary digits of the longest path.
    """
    handles = trie.select("handle", "extent", F.col("depth").alias("_depth"),
                          F.col("up").alias("_up"))
    columns = paths.columns
    found = paths.withColumn("_to", F.size("path"))
    for _ in range(steps):
        probe = F.when(F.col("at") < F.col("_to"), fattest(F.col("at"), F.col("_to")))
        found = found.withColumn("_probe", probe).withColumn("_key", _digest(F.col("_probe")))
        found = found.join(handles, found["_key"] == handles["handle"], "left")
        hit, whole = F.col("handle").isNotNull(), F.col("extent") == _digest(F.col("_depth"))
        found = found.select(
            *[c for c in columns if c != "at"],
            F.when(hit & whole, F.col("_depth")).when(hit, F.col("_up")).otherwise(F.col("at"))
            .alias("at"),
            F.when(hit & whole, F.col("_to")).when(hit, F.col("_up"))
            .otherwise(F.coalesce(F.col("_probe") - 1, "_to")).alias("_to"))
    return found.select(*columns)


def _cut(trie: DataFrame, cuts: DataFrame) -> DataFrame:
    """``trie`` with its edges cut at the depths in ``cuts`` (``first``, ``leaves_at``)."""
    places = cuts.groupBy("first").agg(F.sort_array(F.collect_set("leaves_at")).alias("_cuts"))
    whole = trie.join(places, "first", "left").withColumn("_ends", F.concat(
        F.array("up"), F.coalesce("_cuts", F.array().cast("array<int>")), F.array("depth")))
    pieces = whole.withColumn("_piece", F.explode(F.sequence(F.lit(1), F.size("_ends") - 1)))
    low, high = F.get("_ends", F.col("_piece") - 1), F.get("_ends", F.col("_piece"))
    return _edges(pieces.select(
        low.alias("up"), F.when(low == F.col("up"), F.col("parent")).otherwise(
            F.get("edge", low - F.col("up") - 1)["digest"]).alias("parent"),
        F.slice("edge", low - F.col("up") + 1, high - low).alias("edge")))


def insert_batches(paths: DataFrame) -> DataFrame:
    """The trie of all ``paths`` (distinct ``end``, ``path``), as a table of edges."""
    empty = "up int, parent long, edge " + TURNS
    trie = _edges(paths.sparkSession.createDataFrame([], empty))
    left = stored(paths.where(F.size("path") > 0).select("end", "path", F.lit(0).alias("at")),
                  "open-conversations")
    longest = left.agg(F.max(F.size("path"))).first()[0]
    steps = 0  # nothing to search yet
    while longest:
        reached = locate(trie, left, steps)
        edges = trie.select("first", F.transform("edge", lambda t: t["digest"]).alias("_edge"))
        # The edge that a path takes next, if there is one, and how far it follows it.
        met = reached.withColumn("_next", _digest(F.col("at") + 1)).join(
            edges, F.col("_next") == edges["first"], "left")
        shared = F.size(F.array_intersect(F.transform("path", lambda t: t["digest"]), "_edge"))
        placed = stored(met.select(
            "end", "path", "first", "at",
            (F.col("at") + F.when(F.col("first").isNull(), 0).otherwise(shared))
            .alias("leaves_at")), "placed-conversations")
        on = placed.where(F.col("leaves_at") < F.size("path")).withColumn(
            "_branch", _digest(F.col("leaves_at") + 1))
        chosen = pick_one(on, ["_branch"], [F.xxhash64("end"), F.col("end")])
        grown = _edges(chosen.select(
            F.col("leaves_at").alias("up"), _digest(F.col("leaves_at")).alias("parent"),
            F.slice("path", F.col("leaves_at") + 1, F.size("path")).alias("edge")))
        cuts = placed.where("first is not null and leaves_at > at").select("first", "leaves_at")
        trie = stored(_cut(trie, cuts).unionByName(grown), "conversation-trie")
        # Those that brought an edge end where a node is; the others go on.
        left = stored(on.join(trie.select(F.col("extent").alias("end")), "end", "left_anti")
                      .select("end", "path", F.col("leaves_at").alias("at")), "open-conversations")
        longest = left.agg(F.max(F.size("path"))).first()[0]
        steps = (longest or 0).bit_length()
    return trie


#: What a subtree adds up (``first_id`` takes the smallest).
_TOTALS = ("n_convs", "n_leaves", "spoken", "written")


def subtree_totals(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``first_id`` and the totals taken over each one's whole subtree.

    In round k a node receives what the nodes 2 ** k levels below have gathered, so the
    rounds grow with the logarithm of the tree's height.
    """
    sums = stored(nodes.select("extent", F.col("parent").alias("_above"), "first_id", *_TOTALS),
                  "subtree-totals")
    while sums.where("_above is not null").limit(1).count():
        given = sums.where("_above is not null").groupBy(F.col("_above").alias("extent")).agg(
            F.min("first_id").alias("_first_id"), *[F.sum(c).alias(f"_{c}") for c in _TOTALS])
        above = sums.select(F.col("extent").alias("_above"), F.col("_above").alias("_next"))
        sums = stored(sums.join(given, "extent", "left").join(above, "_above", "left").select(
            "extent", F.col("_next").alias("_above"),
            F.least("first_id", "_first_id").alias("first_id"),
            *[(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in _TOTALS]),
            "subtree-totals")
    return nodes.drop("first_id", *_TOTALS).join(sums.drop("_above"), "extent")


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each end's ids, comma-joined; rows arrive sorted by end, then id."""
    end, digest = None, hashlib.sha256()
    for batch in batches:
        ends, ids = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        starts = np.flatnonzero(np.r_[True, ends[1:] != ends[:-1]]) if len(ends) else []
        done = []
        for a, b in zip(starts, [*starts[1:], len(ends)]):
            text = ",".join(map(str, ids[a:b].tolist())).encode()
            if end == ends[a]:
                digest.update(b"," + text)
                continue
            if end is not None:
                done.append((end, digest.hexdigest()))
            end, digest = int(ends[a]), hashlib.sha256(text)
        yield _digests(done)
    if end is not None:
        yield _digests([(end, digest.hexdigest())])


def _digests(rows: list[tuple[int, str]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([r[0] for r in rows], pa.int64()),
                            pa.array([r[1] for r in rows], pa.string())], ["extent", "ends_sha256"])


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of ``conversations`` (``conv_id``, ``turns``).

    A node at depth d stands for the first d turns (role and text) that its ``n_convs``
    members share; the root, at depth 0, for none.  ``conv_id`` is the smallest member,
    ``parent_conv_id`` the parent's.  ``n_leaves`` counts the childless nodes of its
    subtree, itself included, and ``saved_tokens`` the bytes of text there that need not
    be read again because another conversation began alike.  ``ends_sha256`` is the hash
    of the comma-joined ids that end here.  Ids must be distinct; conversations may have
    no turns.  An empty table has no tree and gives no rows.  The ids that end at one node
    pass through one task, in order and a batch at a time, since their hash asks for it.
    """
    told = stored(conversations.select("conv_id", _prefixes(F.col("turns")).alias("path"))
                  .withColumn("end", _digest(F.size("path"))), "conversation-paths")
    ends = stored(told.groupBy("end").agg(F.count("*").alias("n"), F.min("conv_id")
                                          .alias("first_id")), "conversation-ends")
    # Equal conversations go in once, as the one with the smallest id.
    distinct = told.join(ends.select("end", F.col("first_id").alias("conv_id")),
                         ["end", "conv_id"], "left_semi").select("end", "path")
    trie = insert_batches(distinct)
    root = ends.agg(F.count("*").alias("n")).where("n > 0").select(
        F.lit(0).alias("up"), F.lit(0).alias("depth"), F.lit(None).cast("long").alias("parent"),
        F.array(F.struct(F.lit(ROOT).cast("long").alias("digest"), F.lit(0).cast("long")
                         .alias("bytes"), F.lit(0).cast("long").alias("total"))).alias("edge"),
        F.lit(ROOT).cast("long").alias("extent"))
    listed = (told.select("end", "conv_id").repartition("end").sortWithinPartitions("end", "conv_id")
              .mapInArrow(_listed, "extent long, ends_sha256 string"))
    children = trie.groupBy(F.col("parent").alias("extent")).agg(F.count("*").alias("n_children"))
    total = F.element_at("edge", -1)["total"]
    top = F.get("edge", F.lit(0))
    zero = F.lit(0).cast("long")
    nodes = stored(
        trie.select(*root.columns).unionByName(root)
        .join(ends.withColumnRenamed("end", "extent"), "extent", "left")
        .join(children, "extent", "left").join(listed, "extent", "left").select(
            "up", "depth", "parent", "edge", "extent", "first_id", "ends_sha256",
            F.coalesce("n_children", zero).alias("n_children"),
            F.coalesce("n", zero).alias("n_convs"),
            F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("n_leaves"),
            # Bytes in the texts of all members, and in each distinct turn once.
            (F.coalesce("n", zero) * total).alias("spoken"),
            (total - top["total"] + top["bytes"]).alias("written")), "trie-nodes")
    summed = stored(subtree_totals(nodes), "summed-nodes")
    parents = summed.select(F.col("extent").alias("parent"), F.col("first_id").alias("_up_id"))
    each = summed.join(parents, "parent", "left").select(
        "*", F.posexplode("edge").alias("_i", "_turn"))
    depth = F.when(F.col("depth") == 0, 0).otherwise(F.col("up") + 1 + F.col("_i"))
    before = F.col("_turn.total") - F.col("_turn.bytes")
    last = depth == F.col("depth")
    return each.select(
        F.col("first_id").alias("conv_id"), depth.cast("long").alias("depth"),
        F.when(F.col("_i") == 0, F.col("_up_id")).otherwise(F.col("first_id"))
        .alias("parent_conv_id"), "n_convs",
        F.when(last, F.col("n_children")).otherwise(1).alias("n_children"), "n_leaves",
        (F.col("spoken") - F.col("n_convs") * before
         - (F.col("written") - (before - top["total"] + top["bytes"]))).alias("saved_tokens"),
        F.when(last & F.col("ends_sha256").isNotNull(), F.col("ends_sha256"))
        .otherwise(NO_ENDS).alias("ends_sha256"))
