"""Language-model scores from a hashed maximum-entropy model with word classes.

The probability of a word is that of its class, given the words before, times that of
the word within its class.  The first factor is a softmax over hashed features: the
last word, words further back, and the last two together.  It is trained in rounds: each
task takes gradient steps through its share of the documents, and the weights that they
reach are averaged.  The second factor comes from word counts over all training text.

Words often seen are looked up inside the tasks; the counts of all others are joined,
by a 64-bit hash of the word.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendero.llm.common import WHITE_SPACE, ascii_lower, stored, text_or_empty

#: Classes; 0 holds nothing but the end of a text.
CLASSES = 8
BUCKETS = 1 << 14
#: How far back the single-word features look.
SKIPS = (1, 2, 3, 5)
END = b""
_SUFFIXES = 4096


def words_of(text: str) -> list[bytes]:
    """The words, A-Z lower-cased, and the end of the text."""
    return [*text.encode("utf-8", "replace").lower().split(), END]


def _ending(word: bytes) -> int:
    return xxhash.xxh32_intdigest(word.rstrip(b".,")[-3:]) % _SUFFIXES


def _as_bytes(words: pa.Array) -> list[bytes]:
    return words.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def _endings(words: pa.Array) -> np.ndarray:
    """``_ending`` of many words, each ending hashed once."""
    bare = pc.ascii_rtrim(words, characters=".,").cast(pa.large_binary())
    coded = pc.binary_slice(bare, -3).dictionary_encode()
    return np.array([_ending(w) for w in _as_bytes(coded.dictionary)], np.int64)[
        coded.indices.to_numpy()]


@dataclass
class CodedTexts:
    """The tokens of several texts in a row, by their place among the distinct words.

    Distinct words are looked up and hashed all at once, which is several times faster
    than to do so for every token.
    """

    words: list[bytes]
    endings: np.ndarray
    code: np.ndarray
    text: np.ndarray

    @staticmethod
    def of(texts: Iterable[str]) -> CodedTexts:
        """Finds the same tokens as ``words_of``."""
        text = pc.ascii_trim_whitespace(pc.ascii_lower(pa.array(texts, pa.large_string())))
        # What follows the last space is empty: the end of the text.
        nothing, space = (pa.scalar(s, pa.large_string()) for s in ("", " "))
        spaced = pc.if_else(pc.equal(text, nothing), text,
                            pc.binary_join_element_wise(text, nothing, space))
        split = pc.ascii_split_whitespace(spaced)
        coded = split.flatten().dictionary_encode()
        return CodedTexts(
            _as_bytes(coded.dictionary), _endings(coded.dictionary), coded.indices.to_numpy(),
            np.repeat(np.arange(len(split)), pc.list_value_length(split).to_numpy()))

    def look_up(self, table: dict[bytes, float], missing: float, kind: type = np.int64
                ) -> np.ndarray:
        """The value of each distinct word."""
        return _look_up(table, self.words, missing, kind)


def _look_up(table: dict[bytes, float], words: list[bytes], missing: float,
             kind: type = np.int64) -> np.ndarray:
    return np.fromiter(map(table.get, words, repeat(missing)), kind, len(words))


@dataclass
class WordClasses:
    """A class for every word: listed ones by their company, others by their ending."""

    listed: dict[bytes, int] = field(default_factory=dict)
    endings: np.ndarray = field(default_factory=lambda: np.ones(_SUFFIXES, np.int8))

    def __post_init__(self) -> None:
        self.listed = {**self.listed, END: 0}

    def __call__(self, word: bytes) -> int:
        return int(self.of([word], np.array([_ending(word)]))[0])

    def of(self, words: list[bytes], endings: np.ndarray) -> np.ndarray:
        """The classes of many words, given their endings."""
        known = _look_up(self.listed, words, -1)
        return np.where(known < 0, self.endings[endings], known)


def _slots(texts: Iterable[str], ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Slot and text number of every word: listed ones by rank, all others by their ending."""
    coded = CodedTexts.of(texts)
    rank = coded.look_up(ranks, -1)
    slots = np.where(rank < 0, len(ranks) + coded.endings, rank)[coded.code]
    is_word = coded.look_up({END: 0}, 1)[coded.code] > 0
    return slots[is_word], coded.text[is_word]


def _unit(table: np.ndarray) -> np.ndarray:
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)


def _text_vectors(slots: np.ndarray, text: np.ndarray, texts: int, common: int) -> np.ndarray:
    """Unit vectors from the roots of how often each text has each of the first slots."""
    used = slots < common
    counts = np.bincount(text[used] * common + slots[used], minlength=texts * common)
    return _unit(np.sqrt(counts.reshape(texts, common).astype(np.float32)))


def _first_centres(table: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Centres of a few texts, for the clustering of all texts to start from."""
    centres = [table[0]]
    for _ in range(CLASSES - 2):  # each further centre is the text least like the others
        centres.append(table[(table @ np.array(centres).T).max(axis=1).argmin()])
    centres = np.array(centres)
    for _ in range(rounds):
        cluster = (table @ centres.T).argmax(axis=1)
        centres = _unit(np.array([table[cluster == k].sum(axis=0) for k in range(len(centres))]))
    return centres


def learn_classes(texts: DataFrame, listed: list[bytes], starts: list[str],
                  common: int = 1000, rounds: int = 1) -> WordClasses:
    """Groups words by the kind of text they appear in, over all ``texts``.

    Texts are clustered by the first ``common`` of the ``listed`` words, which come most
    frequent first; ``starts`` are a few texts that the centres start from.  A word takes the
    cluster that uses it most, relative to the cluster's length.  Words that are not listed
    are counted together by their ending.
    """
    if not starts:
        return WordClasses()
    common, width = max(1, min(common, len(listed))), len(listed) + _SUFFIXES
    ranks = dict(zip(listed, range(len(listed))))
    centres = _first_centres(_text_vectors(*_slots(starts, ranks), len(starts), common))

    def summed(of_words: bool, centres: np.ndarray) -> np.ndarray:
        """Per cluster, the sum of its texts' vectors or the uses of each slot."""
        columns = width if of_words else common

        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(len(centres) * columns)
            for batch in batches:
                for at in range(0, len(batch), 512):
                    some = batch["text"].iloc[at:at + 512]
                    slots, text = _slots(some, ranks)
                    table = _text_vectors(slots, text, len(some), common)
                    cluster = (table @ centres.T).argmax(axis=1)
                    if of_words:
                        total += np.bincount(cluster[text] * columns + slots, minlength=len(total))
                    else:
                        total += (np.eye(len(centres), dtype=np.float32)[cluster].T @ table).ravel()
            cell = np.flatnonzero(total)
            yield pd.DataFrame({"cell": cell, "value": total[cell]})

        found = texts.select("text").mapInPandas(add, "cell int, value double").groupBy(
            "cell").agg(F.sum("value").alias("value")).toPandas()  # at most a row per cell
        total = np.zeros(len(centres) * columns)
        total[found["cell"]] = found["value"]
        return total.reshape(len(centres), columns)

    for _ in range(rounds):
        centres = _unit(summed(False, centres)).astype(np.float32)
    uses = summed(True, centres).T
    uses /= np.maximum(uses.sum(axis=0), 1)
    best = uses[:len(listed)].argmax(axis=1) + 1
    endings = uses[len(listed):].copy()
    if listed:
        np.add.at(endings, [_ending(w) for w in listed], uses[:len(listed)])
    known = endings.any(axis=1)
    usual = np.bincount(best if listed else endings[known].argmax(axis=1) + 1, minlength=2)
    return WordClasses({w: int(k) for w, k in zip(listed, best)}, np.where(
        known, endings.argmax(axis=1) + 1, usual.argmax() or 1).astype(np.int8))


def features(hashes: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Feature buckets of every token; ``place`` is its position within its text."""
    columns, back = [], {}
    for skip in (*SKIPS, 2):
        shifted = np.concatenate((np.zeros(min(skip, len(hashes)), np.int64), hashes[:-skip]))
        back[skip] = np.where(place >= skip, shifted[:len(hashes)], 0)
    for skip in SKIPS:
        columns.append((back[skip] * 0x9E3779B1 + skip * 7919) >> 7)
    columns.append((back[1] * 0x85EBCA77 ^ back[2] * 0x27D4EB2F) >> 9)
    return np.stack(columns, axis=1) % BUCKETS


def _flat(coded: CodedTexts, classes: WordClasses) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets and class of every token."""
    hashes = np.fromiter(map(xxhash.xxh32_intdigest, coded.words), np.int64, len(coded.words))
    place = np.arange(len(coded.text)) - np.searchsorted(coded.text, coded.text)
    return (features(hashes[coded.code], place),
            classes.of(coded.words, coded.endings)[coded.code])


def _log_softmax(weights: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    odds = weights.take(buckets[:, 0], axis=0)
    for column in buckets.T[1:]:
        odds += weights.take(column, axis=0)
    odds -= odds.T.copy().max(axis=0)[:, None]  # several times faster than along short rows
    return odds - np.log(np.exp(odds).sum(axis=1, keepdims=True))


def train_step(weights: np.ndarray, speed: np.ndarray, buckets: np.ndarray, goal: np.ndarray,
               rate: float = 0.3) -> None:
    """One Adagrad step on a few thousand tokens, in place."""
    slope = np.exp(_log_softmax(weights, buckets))
    slope[np.arange(len(goal)), goal] -= 1
    used = np.flatnonzero(np.bincount(buckets.ravel(), minlength=len(weights)))
    total = np.stack([np.bincount(buckets.ravel(), np.repeat(s, buckets.shape[1]),
                                  minlength=len(weights))[used] for s in slope.T], axis=1)
    total /= np.sqrt(len(goal))
    pace = speed.take(used, axis=0)
    pace += total ** 2
    speed[used] = pace
    weights[used] = weights.take(used, axis=0) - rate * total / np.sqrt(pace + 1e-6)


def train_classifier(docs: DataFrame, classes: WordClasses, shares: np.ndarray,
                     rounds: int = 2) -> np.ndarray:
    """Weights (bucket, class); the rounds share out all of ``docs``.

    Rows are dealt by id and text, so that copies of a text spread over the rounds.
    The weights start from the classes' ``shares`` of all words.
    """
    start = np.log(np.maximum(shares, 1e-6)) / (len(SKIPS) + 1)
    weights = np.tile(start, (BUCKETS, 1)).astype(np.float32)
    for turn in range(rounds):
        start = weights

        def descend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            own, speed, seen = start.copy(), np.zeros_like(start), 0
            for batch in batches:
                for at in range(0, len(batch), 128):
                    coded = CodedTexts.of(batch["text"].iloc[at:at + 128])
                    buckets, goal = _flat(coded, classes)
                    # Each step takes 8 texts.
                    steps = np.searchsorted(coded.text, np.arange(8, coded.text[-1] + 1, 8))
                    for part, aim in zip(np.split(buckets, steps), np.split(goal, steps)):
                        train_step(own, speed, part, aim)
                    seen += len(goal)
            if seen:
                used = np.flatnonzero(speed.any(axis=1))
                yield pd.DataFrame({"bucket": used, "change": list((own - start)[used] * seen),
                                    "seen": seen})

        share = docs.where(F.pmod(F.xxhash64("id", "text"), F.lit(rounds)) == turn)
        changes = share.select("text").mapInPandas(
            descend, "bucket int, change array<float>, seen long")
        mean = changes.groupBy("bucket").agg(*[
            (F.sum(F.get("change", F.lit(k))) / F.sum("seen")).alias(f"c{k}")
            for k in range(CLASSES)]).toPandas()  # one row per bucket at most
        weights = start.copy()
        weights[mean["bucket"]] += mean[[f"c{k}" for k in range(CLASSES)]].to_numpy(np.float32)
    return weights


def score_texts(docs: DataFrame, training: Column, id_column: str = "doc_id",
                text_column: str = "text", frequent_words: int = 100_000,
                listed_words: int = 30_000, first_texts: int = 1500) -> DataFrame:
    """Log10 probabilities of all texts under a model of those marked as ``training``.

    Per row: the id, ``training``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (add-one word frequencies alone) and ``score`` (the whole model).
    Words unseen in training count as one unknown word of their class.  Null texts are
    empty: they consist of their end.  Repeated rows are scored each.  At most
    ``frequent_words`` counts are looked up in the tasks, and the ``listed_words`` most
    frequent words have a class of their own.  The classes come from all training texts; about ``first_texts`` of
    them give the clustering its start.
    """
    texts = docs.select(F.col(id_column).alias("id"), training.alias("training"),
                        text_or_empty(text_column).alias("text"))
    learned = texts.where("training")
    size = max(1, learned.count())
    draw = F.pmod(F.xxhash64("id", "text", F.lit(7)), F.lit(1_000_000))
    starts = learned.where(draw < first_texts / size * 1_000_000).select("text").toPandas()
    words = F.array_append(F.array_remove(F.split(ascii_lower(F.col("text")),
                                                  f"[{WHITE_SPACE}]+"), ""), F.lit(""))
    counts = stored(learned.select(F.explode(words).alias("word")).groupBy("word").agg(
        F.count("*").alias("n")), "word-counts")
    # The least count at which words are few enough to be looked up in the tasks.
    floor, listed = 2, 0
    steps = counts.select(F.floor(F.log2("n") * 4).alias("step")).groupBy("step").count()
    for step, many in sorted(steps.collect(), reverse=True):  # a few rows for each doubling
        listed += many
        if listed > frequent_words:
            floor = int(2 ** ((step + 1) / 4)) + 1
            break
    common = {r["word"].encode(): math.log10(r["n"] + 1)
              for r in counts.where(F.col("n") >= floor).collect()}
    ranked = counts.where("word != ''").orderBy(F.desc("n"), "word").limit(listed_words).collect()
    classes = learn_classes(learned, [r["word"].encode() for r in ranked], starts["text"].tolist())

    def by_class(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = pa.array(batch["word"], pa.large_string())
            yield pd.DataFrame({"class": classes.of(_as_bytes(words), _endings(words)),
                                "n": batch["n"]})

    sums = counts.mapInPandas(by_class, "class int, n long").groupBy("class").agg(
        F.sum("n").alias("n"), F.count("*").alias("v")).collect()
    total, vocabulary = sum(r["n"] for r in sums), sum(r["v"] for r in sums)
    within, shares = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in sums:
        within[row["class"]] = np.log10(row["n"] + row["v"] + 1)
        shares[row["class"]] = row["n"] / total
    weights = train_classifier(learned, classes, shares)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 128):
                some = batch.iloc[at:at + 128]
                coded = CodedTexts.of(some["text"])
                buckets, group = _flat(coded, classes)
                log_count, text = coded.look_up(common, np.nan, float), coded.text
                codes = np.array([xxhash.xxh64_intdigest(w, 42) if seldom else 0 for w, seldom in
                                  zip(coded.words, np.isnan(log_count).tolist())], np.uint64)
                log_count = log_count[coded.code]
                chance = np.concatenate([
                    _log_softmax(weights, features_part)[np.arange(len(features_part)), goal]
                    for features_part, goal in _chunks(buckets, group)])
                rare = np.isnan(log_count)

                def add(values: np.ndarray, text: np.ndarray = text, n: int = len(some)
                        ) -> np.ndarray:
                    return np.bincount(text, values, minlength=n)

                left = np.split(codes.view(np.int64)[coded.code[rare]],
                                np.searchsorted(text[rare], np.arange(1, len(some))))
                yield pd.DataFrame({
                    "key": some["key"], "id": some["id"], "training": some["training"],
                    "n_tokens": np.bincount(text, minlength=len(some)),
                    "n_listed": add(~rare).astype(int), "listed": add(np.where(rare, 0, log_count)),
                    "context": add(chance / np.log(10) - within[group]), "rare": left})

    # A short key for each row, fixed once the scores are written: rare words carry it.
    # Ids pass as text, which stays exact beside a missing one.
    scored = stored(texts.withColumns({
        "key": F.monotonically_increasing_id(), "id": F.col("id").cast("string")}).mapInPandas(
        score, "key long, id string, training boolean, n_tokens long, n_listed long, "
               "listed double, context double, rare array<long>"), "text-scores")
    seldom = counts.where(F.col("n") < floor).select(F.xxhash64("word").alias("code"), "n")
    rest = (scored.select("key", F.explode("rare").alias("code")).join(seldom, "code")
            .groupBy("key").agg(F.count("*").alias("n_rare"),
                                F.sum(F.log10(F.col("n") + 1)).alias("rarely")))
    known = F.col("listed") + F.coalesce("rarely", F.lit(0.0))
    return scored.join(rest, "key", "left").select(
        F.col("id").cast(docs.schema[id_column].dataType).alias(id_column), "training", "n_tokens",
        (F.col("n_listed") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (known - F.col("n_tokens") * float(np.log10(total + vocabulary + 1))).alias("base_score"),
        (known + F.col("context")).alias("score"))


def _chunks(buckets: np.ndarray, goal: np.ndarray, size: int = 1 << 15) -> Iterator[tuple]:
    for at in range(0, len(goal), size):
        yield buckets[at:at + size], goal[at:at + size]
