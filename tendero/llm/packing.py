"""Packing tokenized documents into fixed-length training sequences.

Lengths are counted in a histogram of fixed width.  Patterns of up to three pieces
that fill a sequence exactly are fitted to it by non-negative least squares, rounded
to whole repeats, and what they leave over is packed by best fit, longest first.  All
of this works on the histogram, so it costs the same for any number of documents; the
pieces then look up their places in parallel.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendero.llm.common import stored, text_or_empty

_PIECES = "doc_id string, piece int, start long, length long, ids_crc32 long"


def _byte_symbols() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others for the characters from
    256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


_SYMBOLS = _byte_symbols()
#: Words of Latin letters with punctuation behind, which the vocabulary can take as they are.
_PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+[.,;:!?]*")
_PARTS = re.compile("[a-zà-öø-ÿß]+|[^a-zà-öø-ÿß]+")


class WordEncoder:
    """Token ids of texts, as little-endian 32-bit bytes, with a cache by word.

    The tokenizer must be byte-level, lower-case its input and split it at white space
    and between letters and punctuation, so that a text's ids are those of its words in
    a row.  Plain words go straight to its vocabulary, all others through its full rules.
    """

    def __init__(self, tokenizer_file: str, cached_words: int = 1_000_000) -> None:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.limit, self.known = cached_words, {}

    def _learn(self, words: set[bytes]) -> None:
        rest = []
        for word in words:
            text = word.decode()
            if _PLAIN.fullmatch(text):
                ids = [t.id for part in _PARTS.findall(text.lower()) for t in
                       self.model.tokenize("".join(map(_SYMBOLS.__getitem__, part.encode())))]
                self.known[word] = struct.pack(f"<{len(ids)}I", *ids)
            else:
                rest.append(text)
        for text, found in zip(rest, self.tokenizer.encode_batch(rest, add_special_tokens=False)):
            self.known[text.encode()] = struct.pack(f"<{len(found.ids)}I", *found.ids)

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [text.encode("utf-8", "replace").split() for text in texts]
        words = set().union(*split)
        missing = words.difference(self.known)
        if len(self.known) + len(missing) > self.limit:
            self.known, missing = {}, words
        self._learn(missing)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048,
                 end_id: int = 0) -> DataFrame:
    """Every document's ids, closed by ``end_id``, in pieces of at most ``capacity``.

    A null text counts as empty: its one piece is the end id alone.
    """
    step = 4 * capacity

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = WordEncoder(tokenizer_file), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for first in range(0, len(batch), 256):
                some = batch.iloc[first:first + 256]
                for doc_id, ids in zip(some["doc_id"], encoder.encode(some["text"].tolist())):
                    ids += end
                    rows += [(doc_id, at // step, at // 4, len(part := ids[at:at + step]) // 4,
                              zlib.crc32(part)) for at in range(0, len(ids), step)]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]
                               )

    # As text, an id stays exact beside a missing one: pandas would make both floats.
    named = docs.select(F.col("doc_id").cast("string"), text_or_empty("text").alias("text"))
    return named.mapInPandas(cut, _PIECES).withColumn("doc_id", F.col("doc_id").cast("long"))


def fill_patterns(size: int) -> np.ndarray:
    """All ways to write ``size`` as a sum of one to three parts, padded with 0."""
    rows = [(size, 0, 0)] + [(size - b, b, 0) for b in range(1, size // 2 + 1)]
    rows += [(size - b - c, b, c) for c in range(1, size // 3 + 1)
             for b in range(c, (size - c) // 2 + 1)]
    return np.array(rows)


def non_negative_fit(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Repeats x >= 0 of the patterns that bring their parts nearest to ``counts``.

    ``counts[k]`` is the number of pieces of size k.  Active-set least squares.
    """
    use = np.zeros((len(counts), len(patterns)), np.float32)
    for column in patterns.T:
        np.add.at(use, (column, np.arange(len(patterns))), 1)
    use[0] = 0
    goal = counts.astype(float)
    x, active = np.zeros(len(patterns)), []
    for _ in range(3 * len(counts)):
        gain = use.T @ (goal - use[:, active] @ x[active])
        gain[active] = 0
        best = int(gain.argmax())
        if gain[best] <= 1e-3 * max(1.0, goal.max()):
            break
        active.append(best)
        while active:
            part = use[:, active].astype(float)
            fit = np.linalg.lstsq(part, goal, rcond=None)[0]
            if (fit > 0).all():
                x[active] = fit
                break
            now = x[active]
            falling = fit <= 0
            step = (now[falling] / np.maximum(now[falling] - fit[falling], 1e-12)).min()
            x[active] = now + step * (fit - now)
            gone = [p for p, f in zip(active, falling) if f and x[p] <= 1e-9]
            x[gone or [active[int(np.argmin(fit))]]] = 0
            active = [p for p in active if x[p] > 0]
    return x


def packing_plan(counts: np.ndarray, width: int = 8, fitted: float = 0.5) -> np.ndarray:
    """Places for ``counts[k]`` pieces of size k in sequences of size ``len(counts) - 1``.

    Patterns are fitted to bars of ``width`` sizes, and repeated for a share ``fitted`` of
    the pieces.  What they leave, pieces and room, is packed by exact size: the largest
    piece first, into the least room that holds it.  That needs pieces of many sizes, so
    patterns for all would end up with more sequences.
    Rows are runs (size, first rank, pieces, first sequence, slot): that many pieces of
    a size, from a rank on, go one each to consecutive sequences, as their slot-th part.
    """
    size, left = len(counts) - 1, counts.astype(np.int64).copy()
    rank, runs, sequences = np.zeros(size + 1, np.int64), [], 0
    rooms: list[tuple[int, int, int, int]] = []  # (room, first sequence, sequences, next slot)

    def place(part: int, pieces: int, sequence: int, slot: int) -> None:
        runs.append((part, rank[part], pieces, sequence, slot))
        rank[part] += pieces
        left[part] -= pieces

    def sizes(bar: int) -> range:
        return range(min(bar * width, size), (bar - 1) * width, -1)

    bars = np.zeros(size // width + 1, np.int64)
    for bar in range(1, len(bars)):
        bars[bar] = sum(left[part] for part in sizes(bar))
    patterns = fill_patterns(len(bars) - 1)
    repeats = np.floor(fitted * non_negative_fit(patterns, bars)).astype(np.int64)
    for p in np.argsort(-repeats, kind="stable")[:np.count_nonzero(repeats)]:
        parts = [int(v) for v in patterns[p] if v]
        times = min([int(repeats[p]), *(int(bars[v]) // parts.count(v) for v in parts)])
        filled = {0: 0}  # by the first sequence of each stretch that is filled alike
        for slot, bar in enumerate(parts if times else []):
            bars[bar] -= times
            at, longer = 0, {}
            for part in sizes(bar):
                pieces = min(times - at, int(left[part]))
                if pieces:
                    place(part, pieces, sequences + at, slot)
                    longer[at] = part
                    at += pieces
            starts = sorted({*filled, *longer})
            filled = {s: filled[max(f for f in filled if f <= s)]
                      + longer[max(f for f in longer if f <= s)] for s in starts}
        ends = [*list(filled)[1:], times]
        for (start, full), end in zip(filled.items(), ends):
            if times and full < size:
                insort(rooms, (size - full, sequences + start, end - start, len(parts)))
        sequences += times
    for part in range(size, 0, -1):
        while left[part]:
            at = bisect_left(rooms, (part,))
            if at == len(rooms):
                new = -(-int(left[part]) // (size // part))
                room, first, many, slot = size, sequences, new, 0
                sequences += new
            else:
                room, first, many, slot = rooms.pop(at)
            times = min(many, int(left[part]))
            place(part, times, first, slot)
            if room > part:
                insort(rooms, (room - part, first, times, slot + 1))
            if times < many:
                insort(rooms, (room, first + times, many - times, slot))
    return np.array(runs, np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, capacity: int = 2048, width: int = 8) -> DataFrame:
    """``pieces`` plus ``sequence_id`` and ``offset``, its place in that sequence.

    In a sequence the pieces lie without gaps.  Rows that repeat each other each get a
    place.  Patterns are fitted to bars of ``width`` lengths.
    """
    pieces = stored(pieces, "token-pieces").withColumn("_size", F.col("length").cast("int"))
    counts = np.zeros(capacity + 1, np.int64)
    for size, n in pieces.groupBy("_size").count().collect():  # one row for each length
        counts[size] = n
    runs = packing_plan(counts, width)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    starts = runs[:, 0] * (1 << 40) + runs[:, 1]

    @F.pandas_udf("struct<sequence_id:long,slot:long>")
    def placed(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        run = runs[np.searchsorted(starts, size.to_numpy(np.int64) * (1 << 40) + rank, "right") - 1]
        return pd.DataFrame({"sequence_id": run[:, 3] + rank - run[:, 1], "slot": run[:, 4]})

    # Ranks within a size: counted in shares of the rows, then shifted by the shares before.
    shares = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("_share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    before = Window.partitionBy("_size").orderBy("_share").rowsBetween(
        Window.unboundedPreceding, -1)
    shift = dealt.groupBy("_size", "_share").count().select(
        "_size", "_share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_shift"))
    within = Window.partitionBy("_size", "_share").orderBy("doc_id", "piece", "ids_crc32")
    ranked = dealt.withColumn("_rank", F.row_number().over(within) - 1).join(
        shift, ["_size", "_share"])
    located = ranked.withColumn("_at", placed("_size", F.col("_rank") + F.col("_shift")))
    # Written down, since equal rows may swap ranks if a task runs again.
    located = stored(located.select(*[c for c in pieces.columns if c != "_size"],
                                    "_at.sequence_id", "_at.slot"), "placed-pieces")
    in_order = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(
        Window.unboundedPreceding, -1)
    return located.withColumn("offset", F.coalesce(F.sum("length").over(in_order), F.lit(0))
                              ).drop("slot")
