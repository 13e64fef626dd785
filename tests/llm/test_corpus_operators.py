"""The corpus operators against brute force, round trips and held-out rows.

All rows are made up for these tests, the abusive ones included.
"""

from __future__ import annotations

import bisect
import hashlib
import os
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tendero.llm import (
    fingerprints,
    jobs,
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

DOCS = "doc_id long, text string, lang string, source string, n_lines int"
VOCABULARY = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "ta") for b in ("bo", "da", "fi", "su")]


def prose(seed: int, words: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(VOCABULARY) + str(pick.randrange(9)) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [prose(i) + "\n  Shared NOTICE\t\nown " + str(i) for i in range(12)]
    rows = [(i, t, "en", "a" if i % 3 else None, 7) for i, t in enumerate(texts)]
    rows += [(20, None, None, None, 7), (21, "", "en", "a", 7), (22, texts[0], "fr", "b", 7),
             (22, texts[0], "fr", "b", 7), (None, "one\n\none", "fr", "b", 7),
             (23, prose(1, 9000), "en", "b", 7)]
    return spark.createDataFrame(rows, DOCS)


def test_shared_lines_go_and_the_rest_keeps_its_order(docs):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").lower()

    rows = docs.collect()
    holders = defaultdict(set)
    for r in rows:
        for line in (r["text"] or "").split("\n"):
            holders[key(line)].add(r["doc_id"])
    want = Counter()
    for r in rows:
        lines = (r["text"] or "").split("\n")
        kept = [x for x in lines if not key(x) or len(holders[key(x)]) < 10]
        want[r["doc_id"], "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    got = line_dedup.drop_shared_lines(docs)
    assert Counter((r["doc_id"], r["text"], r["n_lines"], r["n_dropped"])
                   for r in got.collect()) == want
    assert line_dedup.drop_shared_lines(docs.limit(0)).count() == 0


def test_documents_of_many_shared_lines(spark):
    menu = "\n".join(f"entry {i}" for i in range(30_000))
    table = spark.createDataFrame([(i, f"{menu}\nown {i}\n{menu}", "mine") for i in range(10)],
                                  "doc_id long, text string, _lost string")
    got = line_dedup.drop_shared_lines(table).collect()
    assert {(r["text"], r["n_dropped"], r["_lost"]) for r in got} == {
        (f"own {i}", 60_000, "mine") for i in range(10)}


def brute_fingerprint(text: str) -> int:
    words = text.lower().split()
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicates_match_all_pairs(spark, docs):
    base = prose(5, 400)
    near = [(100 + i, base.replace(" ", f" x{i} ", 1), "en", "a", 0) for i in range(30)]
    rows = docs.union(spark.createDataFrame(near, DOCS))
    prints = [(r["doc_id"], brute_fingerprint(r["text"] or "")) for r in rows.collect()]
    group = {p: p for _, p in prints}
    changed = True
    while changed:  # smallest label within three bits, until nothing changes
        changed = False
        for a in group:
            low = min(group[b] for b in group if (a ^ b).bit_count() <= 3)
            changed, group[a] = changed or low < group[a], min(low, group[a])
    first = defaultdict(list)
    for doc_id, p in prints:
        if doc_id is not None:
            first[group[p]].append(doc_id)
    want = Counter((i, p, min(first[group[p]], default=None)) for i, p in prints)
    got = simhash.near_duplicate_groups(rows).collect()
    assert Counter((r["doc_id"], r["fingerprint"] % 2 ** 64, r["component_id"])
                   for r in got) == want
    assert simhash.near_duplicate_groups(rows.limit(0)).count() == 0


def test_different_texts_without_an_id_of_their_own_stay(spark):
    rows = [(None, prose(i, 90)) for i in range(6)] + [(7, prose(i, 90)) for i in range(4, 9)]
    rows += [(8, prose(8, 90)), (None, prose(0, 90))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, table, "").collect()
    want = [(None if i < 4 else 7, prose(i, 90)) for i in range(9)]
    assert Counter(map(tuple, kept)) == Counter(want)


def test_large_buckets_are_searched_in_blocks(spark):
    pick = random.Random(3)
    values = {pick.getrandbits(30) for _ in range(60)}
    values |= {v ^ (1 << pick.randrange(30)) for v in values}
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")

    def linked(block):
        links = [(r["member"], r["root"]) for r in simhash.near_links(table, 3, block).collect()]
        label = {v: v for v in values}
        for _ in values:
            for a, b in links:
                label[a] = label[b] = min(label[a], label[b])
        return label

    assert linked(4) == linked(4096)


def test_variants_are_never_gathered_to_be_broadcast(spark, tmp_path):
    spark.range(1000).select(F.xxhash64("id").alias("fingerprint")).write.parquet(
        str(tmp_path / "prints"))
    links = simhash.near_links(spark.read.parquet(str(tmp_path / "prints")))
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicate_groups_stay_out_of_the_driver(spark, tmp_path):
    """Only keys with many rows may be broadcast, never a row for each document."""
    spark.range(300).select(F.col("id").alias("doc_id"), F.concat_ws(
        " ", F.sha2(F.col("id").cast("string"), 256), F.lit("some more words")).alias("text"),
        F.lit("en").alias("lang")).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [_row" in plan and "SortMergeJoin [fingerprint" in plan
    assert plan.count("BroadcastHashJoin") <= 1
    assert kept.count() == 300


def test_mix_reaches_its_targets(spark, docs):
    cells = spark.createDataFrame([("a", "en", 900), ("a", "fr", 100), ("b", "en", 50),
                                   ("b", "fr", 150)], "source string, lang string, tokens long")
    shares = {"source": {"a": 0.5, "b": 0.5}, "lang": {"en": 0.4, "fr": 0.6}}
    weights = mixing.raked_weights(cells, {m: spark.createDataFrame(
        list(s.items()), f"{m} string, share double") for m, s in shares.items()}).collect()
    for margin, wanted in shares.items():
        for value, share in wanted.items():
            mass = sum(r["tokens"] * r["weight"] for r in weights if r[margin] == value)
            assert mass / 1200 == pytest.approx(share, abs=0.01)
    mixed = mixing.mix_to_targets(docs, {"source": 0.5, "lang": 0.5}).collect()
    assert len(mixed) == docs.count()
    assert all(0 < r["keep_probability"] <= 1 for r in mixed)
    assert len({r["kept"] for r in mixed if r["doc_id"] == 22}) == 1


def test_a_rare_cell_does_not_thin_out_the_mix(spark):
    rows = [(i, prose(i), "en" if i % 4 else "fr", "ab"[i % 3 == 0], 0) for i in range(600)]
    rare = [(600, prose(600), "is", "c", 0)]
    mixed = mixing.mix_to_targets(spark.createDataFrame(rows + rare, DOCS),
                                  {"source": 0.7, "lang": 0.7}).collect()
    tokens = sum(r["tokens"] for r in mixed)
    assert sum(r["tokens"] * r["keep_probability"] for r in mixed) / tokens == pytest.approx(
        0.7, abs=0.01)
    assert [r["keep_probability"] for r in mixed if r["doc_id"] == 600] == [pytest.approx(1)]
    french = sum(r["tokens"] * r["keep_probability"] for r in mixed if r["lang"] == "fr")
    assert 0.3 < french / (0.7 * tokens) < 0.34  # a quarter of all tokens, lifted


def test_fingerprints_recognise_edits(docs):
    rows = {r["doc_id"]: r for r in fingerprints.compare_with_edits(docs).collect()}
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    order = sorted((i for i in texts if i is not None), reverse=True)
    for i, after in zip(order, [*order[1:], None]):
        third = len(texts[i]) // 3
        following = texts[i] if i == 22 else texts[after]  # 22 is there twice
        want = texts[i][:len(texts[i]) - third] + following[:third]
        if i != 22:
            assert rows[i]["edited"] == want
        if len(texts[i]) > 400:
            assert rows[i]["near_edited"] > 0.35
    assert rows[0]["sketch"] == rows[22]["sketch"]
    assert rows[20]["near_edited"] == 1.0
    assert fingerprints.compare_with_edits(docs.limit(0)).count() == 0


def test_toxic_clauses_are_told_from_clean_ones(spark):
    pick = random.Random(8)
    rows = []
    for i in range(200):
        words = [pick.choice(VOCABULARY) + pick.choice(VOCABULARY) for _ in range(60)]
        if i % 4 == 0:
            words[30] = f"zorgling{i % 7}"
        rows.append((" ".join(words), int(i % 4 == 0)))
    model = toxicity.fit_toxicity(spark.createDataFrame([*rows, (None, 0), ("", None)],
                                                        "text string, toxic int"))
    tried = spark.createDataFrame([(0, "kabo1 zorgling9 tada2"), (1, prose(7)), (2, None),
                                   (3, "You are an IDIOT!")], "doc_id long, text string")
    score = {r[0]: r[1] for r in tried.select(
        "doc_id", toxicity.toxicity(F.col("text"), model)).collect()}
    assert score[0] > 0.7 and score[3] > 0.7
    assert score[1] == score[2] < 0.3
    assert toxicity.fit_toxicity(spark.createDataFrame([], "text string, toxic int")).stems == {}


def test_harmless_clauses_stay_below_the_limit(spark):
    # Made-up texts: every toxic one holds listed insults that are aimed at nobody.
    pick, insults = random.Random(4), ["clown", "stupid", "trash", "idiot"]
    rows = [(prose(i) + (f" {pick.choice(insults)} {prose(i, 5)} {pick.choice(insults)}"
                         if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(300)]
    rows += [(f"the {w} scum {prose(i, 4)}", 0) for i, w in enumerate(VOCABULARY * 4)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    assert model.words["scum"] < 1  # labels lower a listed word
    symbols = toxicity._Symbols(model)

    def score(text):
        return toxicity.toxicity_of(text, model, symbols)

    assert score("the clown sang at the circus for the children") < 0.7
    assert score("this is not stupid") < 0.7
    assert score("he threw the trash away") < 0.7
    assert score("You are a clown!") > max(0.7, score("There was a clown!"))
    assert score("idiot, that is what you are") > 0.7
    assert score(f"the clown. {prose(1, 5000)}. stupid weather") < 0.7
    assert score(f"{prose(1, 5000)}. You stupid clown") > 0.7
    assert score("i will kill him") > score("i will kill time")


def test_frames_compose():
    state, marks = ("out",) * 3, ()
    for symbol in (toxicity.REPORT, toxicity.NEGATION, toxicity.TARGET, toxicity.INSULT):
        state, marks = toxicity.GRAMMAR[state, symbol]
    assert marks == ("reported", "negated", "aimed")


def best_fit(counts):
    """How many sequences the plain rule needs: largest first, into the least room."""
    rooms = []
    for size in range(len(counts) - 1, 0, -1):
        for _ in range(int(counts[size])):
            at = bisect.bisect_left(rooms, size)
            room = rooms.pop(at) if at < len(rooms) else len(counts) - 1
            bisect.insort(rooms, room - size)
    return len(rooms)


@pytest.mark.parametrize("kind", ["tiny", "mixed", "long"])
def test_packing_needs_no_more_sequences_than_best_fit(kind):
    pick, counts = np.random.default_rng(2), np.zeros(2049, np.int64)
    sizes = {"tiny": np.ones(2048), "mixed": pick.lognormal(5.5, 1.1, 6000).clip(1, 2048),
             "long": pick.integers(500, 2049, 4000)}[kind].astype(int)
    np.add.at(counts, sizes, 1)
    filled, seen = Counter(), Counter()
    for size, rank, pieces, sequence, slot in packing.packing_plan(counts):
        assert rank == seen[size]
        seen[size] += pieces
        for at in range(sequence, sequence + pieces):
            filled[at] += size
            assert (at, slot) not in seen
            seen[at, slot] = 1
    assert all(seen[size] == n for size, n in enumerate(counts))
    assert max(filled.values()) <= 2048
    assert len(filled) <= best_fit(counts) * 1.003 + 1 - (kind == "tiny")


def test_ids_stay_exact_beside_a_missing_one(spark):
    big = 2 ** 53 + 1
    docs = spark.createDataFrame([(big, "a b"), (None, "c d"), (3, None)], "doc_id long, text string")
    pieces = packing.token_pieces(docs.coalesce(1), jobs.tokenizer_file())
    assert {r.doc_id for r in pieces.collect()} == {big, None, 3}
    scored = maxent.score_texts(docs.coalesce(1), F.lit(True))
    assert {r.doc_id for r in scored.collect()} == {big, None, 3}


def test_packed_ids_round_trip(docs):
    from tokenizers import Tokenizer

    path = jobs.tokenizer_file()
    tokenizer = Tokenizer.from_file(path)
    packed = packing.pack_pieces(packing.token_pieces(docs, path, 256), 256).collect()
    ids = {r["doc_id"]: tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [0]
           for r in docs.collect()}
    rows = defaultdict(list)
    for r in packed:
        part = ids[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert len(part) == r["length"]
        assert r["ids_crc32"] == zlib.crc32(np.array(part, "<u4").tobytes())
        rows[r["sequence_id"]].append((r["offset"], r["length"]))
    assert sum(r["length"] for r in packed) == sum(len(ids[r["doc_id"]]) for r in docs.collect())
    for places in rows.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256


def test_encoder_agrees_with_the_tokenizer():
    encoder = packing.WordEncoder(jobs.tokenizer_file())
    texts = ["It's O'Neil's ÉCOLE, naïve... straße; 12th A1b2 <|endoftext|>", "éa  x y",
             "\x1cfoo\x1fbar İstanbul ΣΑΣ 漢字かな 🙂!?", "a,b,c. d!! don't", ""]
    for text, ids in zip(texts, encoder.encode(texts)):
        want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want, text


def test_trusted_text_has_lower_perplexity(spark):
    model = kneser_ney.fit_kneser_ney(spark.createDataFrame(
        [(prose(i, 200),) for i in range(40)] + [(None,), ("",)], "text string"))
    good, junk, none = model.perplexities([prose(99), "## x1 ## x2 ## x3", ""],
                                          kneser_ney.WordHashes())
    assert good < junk and none == 1


def kneser_ney_perplexity(trusted, text, left_out=False):
    """Plain interpolated modified Kneser-Ney over all ``trusted`` texts."""
    def pairs(text):
        words = (text or "").lower().split()
        return list(zip([None, *words], words))

    def discounts(counts):
        n = Counter(counts)
        y = n[1] / max(1, n[1] + 2 * n[2])
        steps = [k - (k + 1) * y * n[k + 1] / n[k] if n[k] else k / 2 for k in (1, 2, 3)]
        return [0, *(min(max(s, 0.05), k - 0.05 if k == 1 else k - 0.1)
                     for k, s in zip((1, 2, 3), steps))]

    counts = Counter(p for t in trusted for p in pairs(t))
    follows = Counter(word for _, word in counts)
    total, given = Counter(), Counter()
    steps, word_steps = discounts(counts.values()), discounts(follows.values())
    for (before, _), n in counts.items():
        total[before] += n
        given[before] += steps[min(n, 3)]
    taken = sum(word_steps[min(n, 3)] for n in follows.values())
    own = Counter(pairs(text)) if left_out else Counter()
    loss = 0
    for before, word in pairs(text):
        low = taken / len(counts) / (len(follows) + 1)
        if word in follows:
            low += (follows[word] - word_steps[min(follows[word], 3)]) / len(counts)
        n = counts[before, word] - own[before, word]
        if before in total:
            low = low * given[before] / total[before] + (n - steps[min(n, 3)]) / total[before]
        loss -= np.log(low)
    return np.exp(loss / max(1, len(pairs(text))))


@pytest.mark.parametrize("frequent_pairs", [0, 40, 1_000_000])
def test_perplexity_counts_frequent_and_rare_pairs(spark, frequent_pairs):
    trusted = [prose(i, 150) for i in range(30)] + ["once only", None, ""]
    texts = trusted + [prose(50, 90).upper(), "once\x0bonly \t never seen", "kabo1 kabo1 " * 40]
    model = kneser_ney.fit_kneser_ney(
        spark.createDataFrame([(t,) for t in trusted], "text string"), frequent_pairs)
    rows = [(i, t, None if i % 2 else "en") for i, t in enumerate(texts)]
    rows += [rows[3], (None, "once only", "en")]
    got = kneser_ney.score_perplexity(spark.createDataFrame(
        rows, "doc_id long, text string, lang string"), model).collect()
    assert Counter((r["doc_id"], r["lang"]) for r in got) == Counter((r[0], r[2]) for r in rows)
    for r in got:
        text = "once only" if r["doc_id"] is None else texts[r["doc_id"]]
        assert r["perplexity"] == pytest.approx(kneser_ney_perplexity(trusted, text), rel=1e-4)
        if text in trusted:
            assert r["left_out"] == pytest.approx(
                kneser_ney_perplexity(trusted, text, left_out=True), rel=1e-4)


def test_all_trusted_documents_are_counted_and_set_the_limits(spark, tmp_path):
    texts = [prose(i, 80) for i in range(60)] + ["## x1 ## x2 ## x3"]
    spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)],
                          "doc_id long, text string, lang string").write.parquet(
                              f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 40)) for i in range(50)] + [(None, 1), (3, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet")
    got = {r["doc_id"]: r for r in jobs.text_quality(spark, str(tmp_path)).collect()}
    want = [kneser_ney_perplexity(texts[:40], t, left_out=i < 40) for i, t in enumerate(texts)]
    assert [got[i]["perplexity"] for i in range(61)] == pytest.approx(want, rel=1e-4)
    limit = sorted(want[:40])[39]  # 98 % of 40 documents
    assert [r["max_perplexity"] for r in got.values()] == pytest.approx([limit] * 61, rel=1e-4)
    assert not got[60]["keep"] and sum(r["keep"] for r in got.values()) >= 40
    empty = tmp_path / "empty"
    for name in ("documents", "labels"):
        spark.read.parquet(f"{tmp_path}/{name}.parquet").limit(0).write.parquet(
            f"{empty}/{name}.parquet")
    assert jobs.text_quality(spark, str(empty)).count() == 0


def test_known_context_makes_a_text_likelier(spark):
    rows = [(i, prose(i, 80) if i % 2 else prose(i, 80).replace(" ", " É").upper())
            for i in range(300)] + [(300, None), (300, None), (301, "never seen")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = maxent.score_texts(table, F.col("doc_id") % 5 != 1, frequent_words=50).collect()
    counts = Counter(w for i, t in rows if i % 5 != 1 for w in maxent.words_of(t or ""))
    total, texts = sum(counts.values()), dict(rows)
    assert len(got) == len(rows)
    for r in got:
        words = maxent.words_of(texts[r["doc_id"]] or "")
        want = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert r["base_score"] == pytest.approx(want)
        assert (r["n_tokens"], r["train_tokens"]) == (len(words), total)
        assert r["n_known"] == sum(w in counts for w in words)
    held = [r for r in got if not r["training"] and r["n_tokens"] > 50]
    assert np.mean([r["score"] > r["base_score"] for r in held]) > 0.9


def test_words_are_looked_up_once_however_often_they_occur():
    texts = ["", " \t", "Tea tea\x0bTEA, " * 500, "\u00c9t\u00e9\u00a0x  y\n", "\x1c tea,. .,", "tea\x85r"]
    coded = maxent.CodedTexts.of(texts)
    assert len(set(coded.words)) == len(coded.words) == 9
    assert [[coded.words[c] for c in coded.code[coded.text == i]]
            for i in range(len(texts))] == [maxent.words_of(t) for t in texts]
    classes = maxent.WordClasses({b"tea": 3}, np.arange(4096) % 7 + 1)
    assert classes.of(coded.words, coded.endings).tolist() == [classes(w) for w in coded.words]


def test_word_classes_come_from_all_texts(spark):
    # Made-up texts of two kinds; "late" words are in none of the texts to start from.
    kinds = [["tea", "cup", "milk"], ["bolt", "nut", "gear"]]
    starts = [" ".join(kinds[i % 2] * 3) for i in range(8)]
    late = [" ".join(kinds[i % 2] * 3 + [f"late{i % 2}"] * 2 + [f"once{i}{('ing', 'ous')[i % 2]}"])
            for i in range(60)]
    listed = [w.encode() for w in [*kinds[0], *kinds[1], "late0", "late1"]]
    classes = maxent.learn_classes(spark.createDataFrame([(t,) for t in starts + late],
                                                         "text string"), listed, starts)
    assert classes(b"late0") == classes(b"tea") != classes(b"bolt") == classes(b"late1")
    assert classes(b"nothing") == classes(b"tea") and classes(b"serious") == classes(b"bolt")


def test_every_training_text_moves_the_weights(spark):
    # Made-up texts of two words each: a text's second word is the only one in its context.
    rows = [(i, f"first{i} second{i}") for i in range(40)]
    classes = maxent.WordClasses()
    shares = np.full(maxent.CLASSES, 1 / maxent.CLASSES)
    weights = maxent.train_classifier(spark.createDataFrame(rows, "id long, text string"),
                                      classes, shares)
    untouched = np.log(1 / maxent.CLASSES) / (len(maxent.SKIPS) + 1)
    for _, text in rows:
        hashes = np.array([maxent.xxhash.xxh32_intdigest(w) for w in maxent.words_of(text)])
        own = maxent.features(hashes, np.arange(3))[1, 0]  # the word before "second"
        assert not np.allclose(weights[own], untouched)


def test_neighbour_graph_holds_few_products_at_a_time():
    vectors = np.random.default_rng(2).normal(size=(8192, 8))
    tracemalloc.start()
    graph = neighbours.neighbour_graph(vectors, 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6  # all products: 537 MB
    score = vectors[-1] @ vectors.T
    assert set(graph[-1]) == set(np.argsort(-score[:-1])[:5])


@pytest.mark.parametrize("spread", [0, 1])  # 1: the longest vectors are 1,000 times the shortest
def test_neighbours_recall(spark, spread):
    random_state = np.random.default_rng(1)
    centres = random_state.normal(size=(12, 16))
    vectors = centres[np.arange(3000) % 12] + 0.5 * random_state.normal(size=(3000, 16))
    vectors *= random_state.lognormal(0, spread, size=(3000, 1))
    vectors[100:400] = vectors[100]  # many equal vectors: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16), (9060, [None] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in neighbours.nearest(table, F.col("vec_id") % 20 == 0).orderBy("rank").collect():
        got[r["query_id"]].append(r["vec_id"])
    assert set(got) == set(range(0, 3000, 20))
    hits = 0
    for query, found in got.items():
        score = np.einsum("ij,j->i", vectors, vectors[query])
        score[query] = -np.inf
        hits += len(set(found) & set(np.argsort(-score, kind="stable")[:20].tolist()))
    assert hits / (20 * len(got)) >= 0.9
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0


def test_archives_round_trip(spark, tmp_path):
    page = "<p>" + "é\r\n\r\nWARC/1.1\r\n" * 20
    rows = [(3, "http://a/x y", page), (1, "http://b", page), (2, None, "short"), (4, "u", "short"),
            (5, "u", None), (6, "u", page + "!"), (7, "u", page)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"),
                        str(tmp_path / "warc"), pages_per_file=3)
    got = warc.assemble_captures(warc.read_records(spark, str(tmp_path / "warc"))).collect()
    found = {r["metadata"]["page_id"]: r for r in got}
    assert len(got) == len(rows) == len(found)
    for page_id, _, html in rows:
        payload, r = (html or "").encode(), found[page_id]
        assert r["response"]["payload_bytes"] == len(payload)
        assert r["response"]["payload_digest"] == hashlib.sha256(payload).hexdigest()
        assert r["response"]["type"] == ("revisit" if page_id in (3, 7) else "response")
        assert r["refers_to"] == (1 if page_id in (3, 7) else None)
        assert r["request"]["concurrent_to"] == r["response"]["record_id"]


def test_pipeline_packs_clean_documents_once(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    packed = corpus_pipeline.run(spark, tables).select("doc_id", "piece").collect()
    assert packed and len(set(packed)) == len(packed)
    toxic = {r[0] for r in duckdb.sql(
        f"select doc_id from '{tables}/labels.parquet' where toxic = 1").fetchall()}
    assert len(toxic & {r["doc_id"] for r in packed}) <= 0.2 * len(toxic)
