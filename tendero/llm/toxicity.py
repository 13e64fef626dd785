"""Toxicity of documents, scored clause by clause with a weighted pattern grammar.

A lexicon turns each word of a clause into a symbol: insult, threat, target, negation,
reporting verb or nothing of note.  Three small transducers, composed into one, follow
the symbols and tell in which frame an insult or threat stands: reported, negated,
aimed at somebody.  Each match weighs as much as its word and its frame, and a
document's score is the probability that the sum of its matches implies.

An insult that is aimed at nobody and stands alone in its clause is weak evidence: it
counts for less the longer the text is, and one everyday word ("the clown sang") never
makes a text more likely toxic than not.

General word lists start the lexicon.  The rest, and what a frame adds or takes away,
is learned from labelled documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendero.llm.common import bound, stored, text_or_empty

INSULT, THREAT, TARGET, NEGATION, REPORT = "insult", "threat", "target", "negation", "report"
#: Somebody spoken of: threats can be aimed at them, insults only at those spoken to.
OTHERS = "others"

#: Words known beforehand: English, German, French, Spanish.
WORDS = {
    INSULT: "idiot moron loser scum trash stupid pathetic worthless disgusting clown "
            "dumm abschaum connard imbécile estúpido imbécil",
    THREAT: "kill hurt destroy strangle stab töten umbringen tuer frapper matar golpear",
    TARGET: "you your you're du ihr euch tu vous toi tú usted ustedes",
    OTHERS: "he she they him her them ihn ihm ihnen lui leur ella ellos",
    NEGATION: "not no never isn't aren't wasn't nicht kein keine nie pas jamais nunca",
    REPORT: "said says wrote quoted called alleged sagte schrieb dit écrit dijo escribió",
}
#: Log odds that a word of the lists gives before any label is seen.
LISTED_WEIGHT = 4.0
#: Lone insults count in full if there is one for every so many characters.
LONE_SPREAD = 3000
#: What a frame adds to a match before any label is seen, and how many matches that equals.
#: Labels can halve or double it.
FRAME_PRIOR = {"reported": -2.0, "negated": -2.0, "aimed": 1.0}
PRIOR_MATCHES = 5
#: Word beginnings of these lengths stand for the inflections and compounds of a stem.
STEMS = (4, 5, 6)


def _scope(name: str, opener: str) -> dict:
    """Transducer: once ``opener`` is read, insults and threats carry the mark ``name``."""
    return {("out", opener): ("in", None), ("out", INSULT): ("out", None),
            ("out", THREAT): ("out", None), ("in", INSULT): ("in", name),
            ("in", THREAT): ("in", name)}


def compose(*machines: dict) -> dict:
    """One transducer that reads each symbol with all ``machines`` and joins their marks."""
    symbols = {symbol for machine in machines for _, symbol in machine}
    start = tuple("out" for _ in machines)
    arcs, open_states = {}, [start]
    while open_states:
        state = open_states.pop()
        for symbol in symbols:
            steps = [m.get((s, symbol), (s, None)) for m, s in zip(machines, state)]
            goal = tuple(s for s, _ in steps)
            if goal != state and not any(k[0] == goal for k in arcs) and goal != start:
                open_states.append(goal)
            arcs[state, symbol] = goal, tuple(mark for _, mark in steps if mark)
    return arcs


GRAMMAR = compose(_scope("reported", REPORT), _scope("negated", NEGATION), _scope("aimed", TARGET))


@dataclass
class ToxicityModel:
    """Learned word and frame weights; ``stems`` maps a word beginning to its log odds."""

    base: float = -3.0
    words: dict[str, float] = field(default_factory=dict)
    stems: dict[str, float] = field(default_factory=dict)
    frames: dict[str, float] = field(default_factory=lambda: dict(FRAME_PRIOR))

    def symbol(self, token: str) -> tuple[str, float, bool] | None:
        """The token's symbol, weight and whether it is a listed, everyday word.

        Punctuation around the token doesn't count.
        """
        word = token.strip("\"'()[]{}<>,;:.!?¡¿*-_%$&#|")
        for kind, listed in _LISTED.items():
            if word in listed:
                return kind, self.words.get(word, LISTED_WEIGHT), True
        weight = self.words.get(word) or next(
            (w for n in STEMS if len(word) >= n and (w := self.stems.get(word[:n]))), None)
        return (INSULT, weight, False) if weight else None


_LISTED = {kind: frozenset(words.split()) for kind, words in WORDS.items()}
_CLAUSE_ENDS = str.maketrans({c: "\n" for c in ".!?;"})


class _Symbols(dict):
    """Symbols of the tokens seen lately."""

    def __init__(self, model: ToxicityModel) -> None:
        super().__init__()
        self.model = model

    def __missing__(self, token: str) -> tuple[str, float, bool] | None:
        if len(self) > 300_000:
            self.clear()
        self[token] = found = self.model.symbol(token)
        return found


@dataclass
class Match:
    """An insult or threat; ``lone`` if aimed at nobody and the only one in its clause."""

    weight: float
    frame: tuple[str, ...]
    lone: bool
    everyday: bool


def matches(text: str, symbols: _Symbols) -> Iterator[Match]:
    """Every insult, and every threat that has a target."""
    for clause in text.lower().translate(_CLAUSE_ENDS).split("\n"):
        read = [s for s in map(symbols.__getitem__, clause.split()) if s]
        kinds = [kind for kind, _, _ in read]
        if INSULT not in kinds and THREAT not in kinds:
            continue
        state = ("out", "out", "out")
        if TARGET in kinds or THREAT in kinds and OTHERS in kinds:
            state = GRAMMAR[state, TARGET][0]  # the target may also follow: "idiot, you"
        found = []
        for kind, weight, everyday in read:
            if kind != OTHERS:
                state, frame = GRAMMAR[state, kind]
                if kind == INSULT or kind == THREAT and "aimed" in frame:
                    found.append(Match(weight, frame, "aimed" not in frame, everyday))
        for match in found:
            match.lone = match.lone and len(found) == 1
            yield match


def toxicity_of(text: str, model: ToxicityModel, symbols: _Symbols) -> float:
    """Probability that the text is toxic; a text without matches has the base rate."""
    sure, lone, seen, everyday = 0.0, 0.0, 0, 0
    for match in matches(text, symbols):
        weight = max(0.0, match.weight + sum(model.frames[mark] for mark in match.frame))
        if match.lone:
            lone, seen, everyday = lone + weight, seen + 1, everyday + match.everyday
        else:
            sure += weight
            if sure > 40:
                return 1.0
    lone *= min(1.0, seen * LONE_SPREAD / max(1, len(text)))
    if seen == everyday == 1:
        lone = min(lone, max(0.0, -model.base))
    return 1 / (1 + math.exp(-min(40.0, model.base + sure + lone)))


def _log_odds(toxic: float, clean: float, all_toxic: float, all_clean: float) -> float:
    return math.log((toxic + 0.5) / (all_toxic + 1)) - math.log((clean + 0.5) / (all_clean + 1))


def fit_toxicity(labelled: DataFrame, min_contexts: int = 6, min_weight: float = 4.0,
                 max_entries: int = 5000) -> ToxicityModel:
    """Learns word and frame weights from rows of ``text`` and ``toxic`` (0 or 1).

    A word counts once for every word it follows, so copies of a text add nothing.  At
    most ``max_entries`` entries with the strongest evidence are kept.  Rows without a
    label are ignored; without any rows the general lists stand alone.
    """
    rows = stored(labelled.where("toxic in (0, 1)").select(
        F.lower(text_or_empty("text")).alias("text"), F.col("toxic").cast("int").alias("toxic")),
        "labelled-texts")
    clean, toxic = (rows.where(F.col("toxic") == v).count() for v in (0, 1))
    model = ToxicityModel()
    if not clean or not toxic:
        return model
    tokens = F.array_remove(F.split("text", r"[^\p{L}\p{M}']+"), "")

    def pairs(words: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(words) - 1)),
                           lambda i: F.struct(F.get(words, i).alias("word"),
                                              F.xxhash64(F.get(words, i - 1)).alias("after")))

    seen = (rows.select("toxic", F.explode(bound(tokens, pairs)).alias("pair"))
            .where("pair.word is not null")
            .groupBy("pair.word", "pair.after").agg(F.max("toxic").alias("t"),
                                                    F.max(1 - F.col("toxic")).alias("c"))
            .groupBy("word").agg(F.sum("t").alias("t"), F.sum("c").alias("c")))
    seen = stored(seen, "word-contexts")
    contexts = seen.agg(F.sum("t"), F.sum("c")).first()
    stems = seen.select(F.explode(F.array(*[
        F.when(F.length("word") >= n, F.substring("word", 1, n)) for n in STEMS])).alias("word"),
        "t", "c").where("word is not null").groupBy("word").agg(
        F.sum("t").alias("t"), F.sum("c").alias("c"))
    weight = (F.log((F.col("t") + 0.5) / (contexts[0] + 1))
              - F.log((F.col("c") + 1) / (contexts[1] + 1)))

    def telling(counts: DataFrame) -> dict[str, float]:
        strong = counts.where(F.col("t") >= min_contexts).withColumn("weight", weight).where(
            F.col("weight") >= min_weight).orderBy(F.desc("t"), "word").limit(max_entries)
        return {r["word"]: r["weight"] for r in strong.collect()}

    model.words, model.stems = telling(seen), telling(stems)
    known = F.col("t") + F.col("c")
    listed = seen.where(F.col("word").isin(sorted(_LISTED[INSULT] | _LISTED[THREAT]))).select(
        "word", ((PRIOR_MATCHES * F.lit(LISTED_WEIGHT) + known * weight)
                 / (PRIOR_MATCHES + known)).alias("weight"))
    model.words |= {r["word"]: r["weight"] for r in listed.collect()}  # a row for a listed word
    model.base = max(-6.0, math.log(toxic / clean) - 1)

    def frames_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        symbols = _Symbols(model)
        for batch in batches:
            yield pd.DataFrame([(mark, int(label)) for text, label in
                                zip(batch["text"], batch["toxic"])
                                for match in matches(text, symbols)
                                for mark in match.frame or ("",)],
                               columns=["mark", "toxic"])

    counted = rows.mapInPandas(frames_of, "mark string, toxic int").groupBy("mark").agg(
        F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")).collect()
    counts = {r["mark"]: (r["t"], r["c"]) for r in counted}
    plain = _log_odds(*counts.get("", (0, 0)), toxic, clean)
    for mark, prior in FRAME_PRIOR.items():
        t, c = counts.get(mark, (0, 0))
        shift = min(1.0, _log_odds(t, c, toxic, clean) - plain) if c else 0.0
        learned = (PRIOR_MATCHES * prior + (t + c) * shift) / (PRIOR_MATCHES + t + c)
        model.frames[mark] = sorted((prior / 2, learned, prior * 2))[1]
    return model


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The score of each text, 0 to 1; null counts as empty."""
    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        symbols = _Symbols(model)
        for texts in batches:
            yield pd.Series([toxicity_of(t, model, symbols) for t in texts], dtype="float64")

    return scored(text_or_empty(text))
