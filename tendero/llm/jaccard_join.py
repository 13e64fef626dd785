"""Documents that share most of their word n-grams: an exact Jaccard join of sets.

Sets of similar size share a band, and a band says by how many members two linked sets
can differ at most.  Each set is cut, by the value of its hashes, into more segments than
that, so two linked sets have a segment in common that is exactly the same: such sets meet
in a tile.  Inside a tile, bitmaps that keep the parity of the hashes falling on each bit
are compared first.  Two bitmaps never differ in more bits than their sets in members, so
the bit count bounds the overlap from above; only pairs that pass have their sorted arrays
intersected.

Groups of copies are not expanded into pairs.  Equal sets are one set from the start, and
a set is first compared with a few others that it meets in most tiles, then with the one
in each tile that its bitmap is closest to.  That joins nearly all groups.  Only tiles that
still hold sets from different groups are searched throughout, block by block, for links
between those groups.

Shingles, and whole sets, are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendero.llm.common import stored, text_or_empty
from tendero.operators.components import link_components
from tendero.operators.spread import join_spread

_ODD = np.uint64(0x9E3779B97F4A7C15)
#: The largest sizes of the bands grow by this factor.
BAND_GROWTH = 1.5


def _mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str, words: int = 4) -> np.ndarray:
    """The sorted hashes of a text's distinct word n-grams, A-Z lower-cased.

    A text with fewer words has its whole sequence as the only one; without words, none.
    """
    found = text.encode("utf-8", "surrogatepass").lower().split()  # bytes: ASCII only
    if not found:
        return np.empty(0, np.uint64)
    hashes = pd.util.hash_array(np.array(found, dtype=object), categorize=False)
    size = min(words, len(found))
    joined = np.zeros(len(found) - size + 1, np.uint64)
    for at in range(size):
        joined = (joined + hashes[at:at + len(joined)]) * _ODD
    return np.unique(_mix(joined))


def band_edges(most: int) -> list[int]:
    """The largest size of each band, up to the band that holds ``most``."""
    edges = [4]
    while edges[-1] < most:
        edges.append(int(edges[-1] * BAND_GROWTH))
    return edges


@lru_cache(maxsize=256)
def _segments(largest: int, percent: int) -> tuple[np.ndarray, int]:
    """Where the segments of a band begin, and how many of them may be empty unseen."""
    differing = 2 * largest * (100 - percent) // (100 + percent)
    spare = 1 + differing // 16
    count = differing + 1 + spare
    if not differing:
        return np.empty(0, np.uint64), 0  # only equal sets are linked
    return np.array([(i << 64) // count for i in range(count)], np.uint64), spare


def tile_keys(hashes: np.ndarray, percent: int = 85) -> np.ndarray:
    """Keys of the tiles that a set belongs to: linked, unequal sets have one in common."""
    if not len(hashes):
        return np.empty(0, np.uint64)
    edges = band_edges(len(hashes))
    bands = [edges[-1]]
    if 100 * len(hashes) >= percent * (edges[-1] + 1):  # a larger partner in the next band
        bands.append(int(edges[-1] * BAND_GROWTH))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_mix(hashes + _ODD))))
    keys = []
    for largest in bands:
        begins, spare = _segments(largest, percent)
        if not len(begins):
            continue
        places = np.append(np.searchsorted(hashes, begins), len(hashes))
        key = _mix(sums[places[1:]] - sums[places[:-1]]
                   + _mix(np.arange(len(begins), dtype=np.uint64) + np.uint64(largest << 32)))
        filled = places[1:] > places[:-1]
        # Of the segments that two linked sets share, at most ``spare`` are then empty.
        keys.append(key[filled] if len(filled) - filled.sum() <= spare else key)
    return np.concatenate(keys) if keys else np.empty(0, np.uint64)


def parity_bitmap(hashes: np.ndarray) -> bytes:
    """Two bits for each hash at least: whether an odd number of hashes falls on it."""
    width = 2 << max(5, int(len(hashes) - 1).bit_length())
    odd = np.bincount((hashes & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _fold(bitmaps: np.ndarray, width: int) -> np.ndarray:
    """Bitmaps (rows of 64-bit words) brought to ``width`` words; parities stay right."""
    while bitmaps.shape[1] > width:
        half = bitmaps.shape[1] // 2
        bitmaps = bitmaps[:, :half] ^ bitmaps[:, half:]
    return bitmaps


def may_link(size: int, sizes: np.ndarray, differing: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets that differ in so many bits at least can still be similar enough."""
    both = sizes + size
    return (100 + percent) * (both - differing) >= 2 * percent * both


def described(text: F.Column, words: int, percent: int) -> F.Column:
    """A text's set as ``node`` (its hash, null if empty), ``size``, ``bitmap``, ``tiles``."""
    @F.arrow_udf("struct<node:long,size:long,bitmap:binary,tiles:array<long>>")
    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            nodes, sizes, bitmaps, tiles = [], [], [], []
            for t in texts:
                hashes = shingle_set(t.as_py(), words)
                total = np.sum(_mix(hashes), dtype=np.uint64, keepdims=True)
                nodes.append(int(_mix(total).view(np.int64)[0]) if len(hashes) else None)
                sizes.append(len(hashes))
                bitmaps.append(parity_bitmap(hashes) if len(hashes) else b"")
                tiles.append(tile_keys(hashes, percent).view(np.int64))
            ends = np.cumsum([0, *map(len, tiles)]).astype(np.int32)
            yield pa.StructArray.from_arrays(
                [pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(bitmaps, pa.binary()),
                 pa.ListArray.from_arrays(ends, np.concatenate(tiles or [np.empty(0, np.int64)]))],
                ["node", "size", "bitmap", "tiles"])

    return of_batches(text_or_empty(text))


def _possible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose bitmaps leave room for enough overlap."""
    @F.arrow_udf("boolean")
    def room(size_a: pa.Array, size_b: pa.Array, map_a: pa.Array, map_b: pa.Array) -> pa.Array:
        differing = np.zeros(len(map_a), np.int64)
        for i, (a, b) in enumerate(zip(map_a.to_pylist(), map_b.to_pylist())):
            a, b = np.frombuffer(a, "<u8")[None], np.frombuffer(b, "<u8")[None]
            width = min(a.shape[1], b.shape[1])
            differing[i] = np.bitwise_count(_fold(a, width) ^ _fold(b, width)).sum()
        return pa.array(may_link(size_a.to_numpy(), size_b.to_numpy(), differing, percent))

    one, other = (sets.select(F.col("node").alias(c), F.col("size").alias(f"size_{c}"),
                              F.col("bitmap").alias(f"map_{c}")) for c in "ab")
    return pairs.join(one, "a").join(other, "b").where(
        room("size_a", "size_b", "map_a", "map_b")).select("a", "b")


def _linked(pairs: DataFrame, sets: DataFrame, docs: DataFrame, words: int,
            percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose sets are similar enough, from the texts themselves."""
    @F.arrow_udf("array<long>")
    def hashes(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_set(t.as_py(), words).view(np.int64) for t in texts],
                        pa.list_(pa.int64()))

    @F.arrow_udf("boolean")
    def similar(one: pa.Array, other: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(one, other):
            a, b = (x.values.to_numpy().view(np.uint64) for x in (a, b))
            common = len(np.intersect1d(a, b, assume_unique=True))
            out.append(100 * common >= percent * (len(a) + len(b) - common))
        return pa.array(out, pa.bool_())

    met = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "node")
    holders = sets.join(met, "node").select("node", "holder.*")
    texts = docs.join(holders, docs["_id"].eqNullSafe(holders["id"])
                      & (docs["_content"] == holders["content"]))
    arrays = stored(texts.dropDuplicates(["node"]).select("node", hashes("_text").alias("hashes")),
                    "shingle-arrays")
    one, other = (arrays.select(F.col("node").alias(c), F.col("hashes").alias(f"_{c}"))
                  for c in "ab")
    return pairs.join(one, "a").join(other, "b").where(similar("_a", "_b")).select("a", "b")


def _nearest(tiles: DataFrame, tries: int) -> DataFrame:
    """Each set with a few others to try first, of other groups (``label``).

    A tile proposes a set of its largest group; a set takes those that most of its tiles
    propose.
    """
    groups = tiles.groupBy("tile", "label").agg(F.count("*").alias("n"), F.min("node").alias("b"))
    proposed = groups.groupBy("tile").agg(F.max(F.struct("n", "b", "label")).alias("best"))
    met = tiles.join(proposed, "tile").where(F.col("label") != F.col("best.label"))
    counted = met.groupBy(F.col("node").alias("a"), F.col("best.b").alias("b")).count()
    order = Window.partitionBy("a").orderBy(F.desc("count"), "b")
    return counted.withColumn("_place", F.row_number().over(order)).where(
        F.col("_place") <= tries).select("a", "b")


def _across(tiles: DataFrame, percent: int, block: int, closest: bool) -> DataFrame:
    """Pairs (a, b) from different groups (``label``) that meet in a tile and may link.

    With ``closest``, only one for each set of a tile.  ``tiles`` has a row per ``tile``
    and ``node``.  Large tiles are cut into blocks, and each pair of blocks is a task's row
    of its own.
    """
    @F.pandas_udf("array<struct<a:long,b:long>>")
    def crossing(members: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in _crossing(m, percent, closest)]
                          for m in members], dtype="object")

    counted = tiles.groupBy("tile").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    placed = tiles.join(counted, "tile").withColumn(
        "own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    groups = met.groupBy("tile", F.least("own", "other").alias("low"),
                         F.greatest("own", "other").alias("high")).agg(
        F.collect_list(F.struct("node", "label", "size", "bitmap")).alias("members"))
    return groups.select(F.explode(crossing("members")).alias("pair")).select("pair.*").distinct()


def _crossing(members: list, percent: int, closest: bool) -> Iterator[tuple[int, int]]:
    """Pairs of ``members`` with different labels that their bitmaps let pass."""
    nodes, labels, sizes = (np.array([m[c] for m in members], np.int64)
                            for c in ("node", "label", "size"))
    maps = [np.frombuffer(m["bitmap"], "<u8")[None] for m in members]
    narrow = min(m.shape[1] for m in maps)  # sizes in a tile differ little
    maps = np.concatenate([_fold(m, narrow) for m in maps])
    for i in range(len(nodes)):
        rest = np.flatnonzero(labels != labels[i])
        if not closest:
            rest = rest[rest > i]  # each pair once
        differing = np.bitwise_count(maps[rest] ^ maps[i]).sum(axis=1, dtype=np.int64)
        near = may_link(sizes[i], sizes[rest], differing, percent)
        rest, apart = rest[near], differing[near] / (sizes[rest[near]] + sizes[i])
        if closest and len(rest):
            rest = rest[[np.argmin(apart)]]
        for j in rest:
            yield min(int(nodes[i]), int(nodes[j])), max(int(nodes[i]), int(nodes[j]))


def similar_documents(docs: DataFrame, percent: int = 85, words: int = 4, tries: int = 8,
                      block: int = 4096, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    Two documents are linked if the word n-grams they share are at least ``percent`` of
    those that either has; ``component_id`` is the smallest id reachable over links.  A
    document without words is linked with nothing.  Repeated rows come back as often as
    they were given.  Rows without an id take part; a group of such rows only has a null
    ``component_id``.
    """
    docs = docs.select(F.col(id_column).alias("_id"), text_or_empty(text_column).alias("_text"),
                       F.xxhash64(text_or_empty(text_column)).alias("_content"))
    read = stored(docs.select("_id", "_content", described(F.col("_text"), words, percent)
                              .alias("set")).select("_id", "_content", "set.*"), "shingle-sets")
    sets = stored(read.where("node is not null").groupBy("node").agg(
        F.min("_id").alias("first_id"), F.count("*").alias("copies"), F.min("size").alias("size"),
        F.min("bitmap").alias("bitmap"),
        F.min(F.struct(F.col("_id").alias("id"), F.col("_content").alias("content")))
        .alias("holder")), "distinct-sets")

    members = read.select("node", F.explode("tiles").alias("tile"))
    shared = members.groupBy("tile").agg(F.min("node").alias("_low"), F.max("node").alias("_high"))
    tiles = stored(members.join(shared.where("_low < _high").select("tile"), "tile").distinct(),
                   "shared-tiles")
    across = partial(_across, percent=percent, block=block)
    searches = [partial(_nearest, tries=tries), partial(across, closest=True),
                partial(across, closest=False)]
    links = labels = None
    for search in searches:
        named = tiles.withColumn("label", F.col("node")) if labels is None else tiles.join(
            labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
        open_tiles = named.groupBy("tile").agg(F.min("label").alias("_low"), F.max(
            "label").alias("_high")).where("_low < _high").select("tile")
        left = stored(named.join(open_tiles, "tile").join(
            sets.select("node", "size", "bitmap"), "node"), "open-tiles")
        pairs = stored(_possible(search(left), sets, percent), "possible-pairs")
        found = _linked(pairs, sets, docs, words, percent)
        links = stored(found if links is None else links.union(found), "set-links")
        labels = _labels(links)

    grouped = sets.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    groups = stored(grouped.groupBy("label").agg(F.min("first_id").alias("component_id"),
                                                 F.count("*").alias("members")), "set-groups")
    lookup = stored(join_spread(grouped.select("node", "copies", "label"), groups, ["label"],
                                "members", "node", large=True).select(
                                    "node", "copies", "component_id"), "set-components")
    # A document without words is a group of its own, under a key that no set has.
    found = join_spread(read.where("node is not null").select("_id", "size", "node"), lookup,
                        ["node"], "copies", "_id", large=True)
    alone = read.where("node is null").select("_id", "size", F.col("_id").alias("component_id"))
    return found.select("_id", "size", "component_id").union(alone).select(
        F.col("_id").alias(id_column), F.col("size").alias("n_shingles"), "component_id")


def _labels(links: DataFrame) -> DataFrame:
    """``node`` and ``label`` for all sets that have links."""
    ends = links.union(links.select("b", "b").distinct())
    return link_components(ends, "a", "b").withColumnRenamed("a", "node")
