"""Text quality as perplexity under a Kneser-Ney model of trusted text.

The word pairs of all trusted documents are counted and smoothed by interpolated modified
Kneser-Ney.  A document is kept if its perplexity is within the range that trusted
documents of its language have, each judged as if it had not been counted itself.

Words are numbered by a hash, so that what is known of single words fits into every task;
in large tables a few rare words share a number, and with it their counts.  Word pairs are
not bounded: their counts are dealt out in shares by the pair.  Tasks look frequent pairs
up at once and ask the shares for the others, in arrays that take a few bytes for each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendero.llm.common import stored, text_or_empty
from tendero.operators.spread import join_spread

_WORD_BITS = 21
WORDS = 1 << _WORD_BITS
#: The number that stands before the first word of a text.
_START = 0

# A pair's place is its two word numbers, mixed so that places are spread evenly.  The upper
# 10 bits name its share, the other 32 its code there.  Mixing can be undone.
_MASK = np.uint64((1 << 2 * _WORD_BITS) - 1)
_MIX = 0x9E3779B97F4A7C15
_UNMIX = np.uint64(pow(_MIX, -1, 1 << 64))
_CODE_BITS = np.uint64(32)
SHARES = 1 << (2 * _WORD_BITS - 32)


class WordHashes(dict):
    """Numbers of the words seen lately; the empty word has that of a text's start."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 100_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word) % (WORDS - 1) + 1 if word else _START
        return value


def _words_at(place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of the word before and of the word."""
    pair = place * _UNMIX & _MASK
    return pair >> np.uint64(_WORD_BITS), pair & np.uint64(WORDS - 1)


def word_pairs(texts: list[str] | pa.Array, hashes: WordHashes
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place, text, times) of the distinct word pairs of each text, by place."""
    if not isinstance(texts, pa.Array):
        texts = pa.array(texts, pa.string())
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    coded = split.flatten().dictionary_encode()
    names = coded.dictionary.cast(pa.large_binary()).to_pylist()
    word = np.array([hashes[w] for w in names], np.uint64)[coded.indices.to_numpy()]
    text = np.repeat(np.arange(len(texts), dtype=np.uint64),
                     pc.list_value_length(split).to_numpy())
    text, word = text[word != _START], word[word != _START]
    before = np.concatenate((np.array([_START], np.uint64), word[:-1]))[:len(word)]
    before[np.flatnonzero(text[1:] != text[:-1]) + 1] = _START
    place = (before << np.uint64(_WORD_BITS) | word) * np.uint64(_MIX) & _MASK
    shift = np.uint64(64 - 2 * _WORD_BITS)
    both, times = np.unique(place << shift | text, return_counts=True)
    return both >> shift, (both & np.uint64((1 << int(shift)) - 1)).astype(np.int64), times


def _blocks(texts: pa.Array, most: int = 1_000_000) -> Iterator[tuple[int, pa.Array]]:
    """(place of the first, texts) of runs of about ``most`` bytes, to save memory."""
    size = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    run = (np.cumsum(size) - size) // most
    starts = np.flatnonzero(np.diff(run, prepend=-1))
    for at, end in zip(starts, [*starts[1:], len(texts)]):
        yield int(at), texts.slice(at, end - at)


def _packed(values: np.ndarray) -> bytes:
    """All lowest bytes, then all second ones and so on: mostly zeros, which compress well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _unpacked(arrays: Iterable[bytes], kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.concatenate([np.array([], kind), *(
        np.frombuffer(a, np.uint8).reshape(size, -1).T.copy().view(kind).ravel() for a in arrays)])


def _packed_codes(place: np.ndarray) -> bytes:
    """The codes of sorted places of one share, by their small differences."""
    return _packed(np.diff(place.astype(np.uint32), prepend=np.uint32(0)))


def _unpacked_codes(arrays: Iterable[bytes]) -> np.ndarray:
    return np.concatenate([np.array([], np.uint32), *(
        np.cumsum(_unpacked([a], np.uint32), dtype=np.uint32) for a in arrays)])


def _by_share(place: np.ndarray, **columns: np.ndarray) -> pd.DataFrame:
    """A row for each share with the codes of its places, which are sorted, and more columns."""
    cuts = np.searchsorted(place >> _CODE_BITS, np.arange(SHARES + 1, dtype=np.uint64))
    used = np.flatnonzero(np.diff(cuts))
    return pd.DataFrame({
        "share": used, "codes": [_packed_codes(place[cuts[s]:cuts[s + 1]]) for s in used]} | {
        name: [_packed(values[cuts[s]:cuts[s + 1]]) for s in used]
        for name, values in columns.items()})


def _places(share: int, codes: np.ndarray) -> np.ndarray:
    return codes | np.uint64(share) << _CODE_BITS


def _stored_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(share, places, counts) of each row that ``count_pairs`` made."""
    for batch in batches:
        for share, codes, n in zip(batch["share"], batch["codes"], batch["n"]):
            yield share, _places(share, _unpacked_codes([codes])), _unpacked([n], np.int64)


@dataclass
class Table:
    """Sorted keys with a count each; 0 for all others."""

    keys: np.ndarray
    counts: np.ndarray

    def get(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.counts[at], 0).astype(np.int64)


def _discounts(sizes: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts 0, 1, 2 and 3 or more.

    ``sizes`` says how many counts are 0, 1, 2, 3 and 4.
    """
    n = sizes.astype(float)
    y = n[1] / max(1.0, n[1] + 2 * n[2])
    steps = [k - (k + 1) * y * n[k + 1] / n[k] if n[k] else 0.5 * k for k in (1, 2, 3)]
    return np.array([0.0, *np.clip(steps, 0.05, [0.95, 1.9, 2.9])])


def _kept(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    """The counts less their discounts."""
    return np.maximum(counts - discounts[np.clip(counts, 0, 3)], 0)


@dataclass
class WordTables:
    """p(word | before) = (count - discount) / total[before] + backoff[before] * words[word].

    ``given`` is what the discounts take from each word's pairs: ``backoff`` times its total.
    """

    discounts: np.ndarray
    given: np.ndarray
    backoff: np.ndarray
    words: np.ndarray

    def unpaired(self, place: np.ndarray) -> np.ndarray:
        """Log probabilities of pairs that were never counted."""
        before, word = _words_at(place)
        return np.log(self.backoff[before].astype(float) * self.words[word])

    def gain(self, place: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """What their counts add to the log probabilities of pairs."""
        before, word = _words_at(place)
        return np.log1p(_kept(counts, self.discounts)
                        / (self.given[before].astype(float) * self.words[word]))


@dataclass
class KneserNey:
    """Frequent pairs and single words, and where the counts of all pairs are stored.

    ``noted`` has a bit for each place of the others, told apart without the lowest ``drop`` bits.
    """

    tables: WordTables
    frequent: Table
    noted: np.ndarray
    drop: np.uint64
    counts: DataFrame = field(repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"counts": None}  # tasks can't hold a DataFrame

    def losses(self, texts: list[str] | pa.Array, hashes: WordHashes) -> tuple[pd.DataFrame, tuple]:
        """Per text its words and losses by frequent pairs, and the pairs still to be asked for.

        ``left_out`` is the loss if the text itself had been counted and is taken out again.
        """
        place, text, times = word_pairs(texts, hashes)
        counts, base = self.frequent.get(place), self.tables.unpaired(place)
        found = np.flatnonzero(counts)

        def summed(counts: np.ndarray) -> np.ndarray:
            chance = base.copy()
            chance[found] += self.tables.gain(place[found], counts)
            return np.bincount(text, -chance * times, minlength=len(texts))

        sums = pd.DataFrame({
            "words": np.bincount(text, times, minlength=len(texts)).astype(np.int64),
            "loss": summed(counts[found]), "left_out": summed(counts[found] - times[found])})
        bit = place >> self.drop
        asked = (counts == 0) & (
            self.noted[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 > 0)
        return sums, (place[asked], text[asked], times[asked])

    def perplexities(self, texts: list[str], hashes: WordHashes) -> np.ndarray:
        """Per text, by the frequent pairs alone; one without words has perplexity 1."""
        sums, _ = self.losses(texts, hashes)
        return np.exp(sums["loss"] / np.maximum(sums["words"], 1)).to_numpy()


def count_pairs(texts: DataFrame) -> DataFrame:
    """How often each word pair stands in column ``text``: a row with arrays for each share."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            found = [word_pairs(texts, hashes) for _, texts in _blocks(
                pa.array(batch["text"], pa.large_string()))]
            if found:
                place, at = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
                times = np.bincount(at, np.concatenate([f[2] for f in found]))
                yield _by_share(place, n=times.astype(np.int64))

    def add(parts: pa.Table) -> pa.Table:
        codes, at = np.unique(_unpacked_codes(parts["codes"].to_pylist()), return_inverse=True)
        n = np.bincount(at, _unpacked(parts["n"].to_pylist(), np.int64)).astype(np.int64)
        return pa.table({"share": parts["share"][:1], "codes": [_packed_codes(codes)],
                         "n": [_packed(n)]}, schema=parts.schema)

    schema = "share int, codes binary, n binary"
    return texts.select(text_or_empty("text").alias("text")).mapInPandas(
        count, schema).groupBy("share").applyInArrow(add, schema)


def _word_tables(counts: DataFrame, discounts: np.ndarray) -> WordTables:
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, given, follows = np.zeros((3, WORDS))
        for _, place, n in _stored_pairs(batches):
            before, word = (w.astype(np.int64) for w in _words_at(place))
            np.add.at(total, before, n)
            np.add.at(given, before, n - _kept(n, discounts))
            np.add.at(follows, word, 1)
        used = np.flatnonzero(total + follows)
        yield pd.DataFrame({"word": used, "total": total[used], "given": given[used],
                            "follows": follows[used]})

    sums = counts.mapInPandas(add, "word int, total double, given double, follows double")
    found = sums.groupBy("word").agg(*[F.sum(c).cast("float").alias(c) for c in (
        "total", "given", "follows")]).toArrow()  # at most a row for each word number
    word, total, given, follows = (found[c].to_numpy() for c in found.column_names)
    # The chance of a word in a new context: by how many words it follows.
    follows = follows.astype(np.int64)
    seen = follows > 0
    kept = _kept(follows, _discounts(np.bincount(np.minimum(follows, 5), minlength=6)))
    pairs = max(1, follows.sum())
    unseen = (1 - kept.sum() / pairs) / (seen.sum() + 1)
    tables = WordTables(discounts, *np.ones((3, WORDS), np.float32))
    tables.words[:] = unseen
    tables.words[word] += kept / pairs
    before = total > 0
    tables.given[word[before]] = given[before]
    tables.backoff[word[before]] = given[before] / total[before]
    return tables


def fit_kneser_ney(trusted: DataFrame, frequent_pairs: int = 1_000_000) -> KneserNey:
    """Counts the word pairs of all texts in column ``text`` and smooths them.

    At most ``frequent_pairs`` are looked up in the tasks, the others in their shares.
    """
    counts = stored(count_pairs(trusted), "pair-counts")

    def sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, _, n in _stored_pairs(batches):
            n, pairs = np.unique(n, return_counts=True)
            yield pd.DataFrame({"n": n, "pairs": pairs})

    # Few rows: most pairs have one of a few small counts.
    found = counts.mapInPandas(sizes, "n long, pairs long").groupBy("n").agg(
        F.sum("pairs").alias("pairs")).toPandas().sort_values("n", ascending=False)
    small = found[found["n"] <= 4]
    discounts = _discounts(np.bincount(small["n"], small["pairs"], minlength=6))
    listed = found["n"][found["pairs"].cumsum() <= frequent_pairs]
    floor = int(listed.min()) if len(listed) else np.iinfo(np.int64).max

    # Between 4 and 8 bits for each of the other pairs, up to 32 MB in all.
    others = int(found["pairs"][found["n"] < floor].sum())
    bits = min(28, max(16, (8 * others).bit_length() - 1))
    drop = np.uint64(2 * _WORD_BITS - bits)

    def outline(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for share, place, n in _stored_pairs(batches):
            noted = np.zeros((1 << bits) // SHARES, np.uint8)
            noted[(place[n < floor] >> drop).astype(np.int64) % len(noted)] = 1
            yield pd.DataFrame({
                "share": [share], "places": [_packed(place[n >= floor])],
                "n": [_packed(n[n >= floor])],
                "noted": [np.packbits(noted, bitorder="little").tobytes()]})

    # Bounded: a row for each share with its frequent pairs and 32 kB of bits at most.
    parts = counts.mapInPandas(outline, "share int, places binary, n binary, noted binary"
                               ).toPandas().sort_values("share")
    noted = np.zeros((SHARES, (1 << bits) // SHARES // 8), np.uint8)
    for share, own in zip(parts["share"], parts["noted"]):
        noted[share] = np.frombuffer(own, np.uint8)
    frequent = Table(_unpacked(parts["places"], np.uint64),
                     np.minimum(_unpacked(parts["n"], np.int64), 1 << 31).astype(np.uint32))
    return KneserNey(_word_tables(counts, discounts), frequent, noted.ravel(), drop, counts)


def score_perplexity(docs: DataFrame, model: KneserNey) -> DataFrame:
    """``doc_id``, ``lang``, ``perplexity`` and ``left_out`` of every row.

    ``left_out`` is the perplexity of a text that was counted itself, with its own pairs
    taken out of the counts.  Null and blank texts have perplexity 1.
    """
    # One copy for both steps below.
    shared = docs.sparkSession.sparkContext.broadcast(model)

    schema = pa.schema([
        ("share", pa.int32()), ("key", pa.int64()), ("id", pa.string()), ("lang", pa.string()),
        ("words", pa.int64()), ("loss", pa.float64()), ("left_out", pa.float64()),
        ("codes", pa.binary()), ("texts", pa.binary()), ("times", pa.binary())])

    def pairs_asked(asked: list[tuple], key: int) -> pd.DataFrame:
        place, text, times = map(np.concatenate, zip(*asked))
        order = np.argsort(place)
        # Keys of rows in a batch follow one another: the first one and a distance will do.
        return _by_share(place[order], texts=text[order].astype(np.uint32),
                         times=times[order]).assign(
            key=key, id=None, lang=None, words=0, loss=0.0, left_out=0.0)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()

        def batch_of(rows: pd.DataFrame) -> pa.RecordBatch:
            return pa.RecordBatch.from_pandas(rows, schema, preserve_index=False)

        for batch in batches:
            if not len(batch):
                continue
            key, sums, asked = batch["key"].to_numpy(), [], []
            for at, texts in _blocks(batch["text"]):
                found, (place, text, times) = shared.value.losses(texts, hashes)
                sums.append(found)
                asked.append((place, text + at, times))
                if sum(len(a[0]) for a in asked) > 300_000:
                    yield batch_of(pairs_asked(asked, key[0]))
                    asked = []
            if asked:
                yield batch_of(pairs_asked(asked, key[0]))
            yield batch_of(pd.concat(sums, ignore_index=True).assign(
                share=key % SHARES, key=key, id=batch["id"].to_pylist(),
                lang=batch["lang"].to_pylist(), codes=None, texts=None, times=None))

    def answer(rows: pa.Table, counted: pa.Table) -> pa.Table:
        is_text = pc.is_null(rows["codes"])
        texts = rows.filter(is_text).select(["key", "id", "lang", "words", "loss", "left_out"])
        asked = rows.filter(pc.invert(is_text))
        if not len(asked) or not len(counted):
            return texts
        codes = _unpacked_codes(asked["codes"].to_pylist())
        times = _unpacked(asked["times"].to_pylist(), np.int64)
        key = np.repeat(asked["key"].to_numpy(), pc.binary_length(asked["codes"]).to_numpy() // 4)
        counts = Table(_unpacked_codes(counted["codes"].to_pylist()),
                       _unpacked(counted["n"].to_pylist(), np.int64)).get(codes)
        found = np.flatnonzero(counts)
        key = (key + _unpacked(asked["texts"].to_pylist(), np.uint32))[found]
        place, tables = _places(asked["share"][0].as_py(), codes[found]), shared.value.tables
        counts, times = counts[found], times[found]
        none = pa.nulls(len(found), texts.schema.field("id").type)
        return pa.concat_tables([texts, pa.table({
            "key": key, "id": none, "lang": none, "words": np.zeros(len(found), np.int64),
            "loss": -tables.gain(place, counts) * times,
            "left_out": -tables.gain(place, counts - times) * times}, schema=texts.schema)])

    sums = "key long, id string, lang string, words long, loss double, left_out double"
    # Ids pass as text, which stays exact beside a missing one.
    asked = docs.select(F.monotonically_increasing_id().alias("key"), F.col("doc_id").cast(
        "string").alias("id"), "lang", text_or_empty("text").alias("text")).mapInArrow(
            ask, f"share int, {sums}, codes binary, texts binary, times binary")
    answered = asked.groupBy("share").cogroup(model.counts.groupBy("share")).applyInArrow(
        answer, sums)
    total = answered.groupBy("key").agg(F.max("id").alias("id"), F.max("lang").alias("lang"), *[
        F.sum(c).alias(c) for c in ("words", "loss", "left_out")])

    def perplexity(loss: str) -> Column:
        return F.exp(F.col(loss) / F.greatest("words", F.lit(1))).alias(loss)

    return total.select(F.col("id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "lang",
                        perplexity("loss").alias("perplexity"), perplexity("left_out"))


def judge_quality(scored: DataFrame, trusted: Column, quantile: float = 0.98) -> DataFrame:
    """``scored`` plus ``max_perplexity`` of its language and ``keep``.

    The limit is the ``quantile`` of the language's trusted rows, or that of all
    trusted rows for a language that has none.  Without trusted rows all are kept.
    """
    own = F.percentile_approx(F.when(trusted, F.col("perplexity")), quantile, 10_000)
    overall = scored.agg(own).first()[0]
    keyed = scored.withColumn("_lang", F.coalesce("lang", F.lit("")))
    limits = stored(keyed.groupBy("_lang").agg(F.count("*").alias("_n"), own.alias(
        "max_perplexity")), "perplexity-limits").fillna(
        float("inf") if overall is None else overall, ["max_perplexity"])
    return join_spread(keyed, limits, ["_lang"], "_n", "doc_id").withColumn(
        "keep", F.col("perplexity") <= F.col("max_perplexity")).drop("_lang")
