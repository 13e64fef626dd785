"""Filter interplay, the n-gram join and the conversation trie against brute force.

All texts and conversations are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest

from tendero.llm import conversation_trie, filter_audit, jaccard_join

EMPTY_HASH = hashlib.sha256(b"").hexdigest()


def test_filters_are_counted_as_if_every_order_had_run(spark):
    pick = random.Random(3)
    rows = [(pick.choice(["a", "b", None]), pick.randrange(16), pick.choice([True, False, None]))
            for _ in range(300)]
    frame = spark.createDataFrame(rows, "part string, fails int, good boolean")
    steps = filter_audit.order_steps(filter_audit.lattice_edges(frame, 4, losses=["good"]), "ABCD")
    got = {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails,
                                              r.good, r.shapley) for r in steps.collect()}
    wanted, shapley = {}, defaultdict(int)
    for part in ("a", "b", None):
        mine = [(fails, good) for p, fails, good in rows if p == part]
        for order in permutations(range(4)):
            left = mine
            for step, f in enumerate(order, start=1):
                gone = [r for r in left if r[0] >> f & 1]
                left = [r for r in left if not r[0] >> f & 1]
                failing = sum(r[0] >> f & 1 for r in mine)
                wanted[part, "".join("ABCD"[i] for i in order), step] = (
                    len(left), len(gone), failing - len(gone), sum(r[0] == 1 << f for r in mine),
                    sum(bool(r[1]) for r in gone))
                shapley[part, "ABCD"[f]] += len(gone)
    assert got == {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in wanted.items()}
    assert filter_audit.lattice_edges(frame.limit(0), 4).count() == 0


def varied(seed: int, base: list[str], edits: int) -> str:
    pick, words = random.Random(seed), list(base)
    for _ in range(edits):
        words[pick.randrange(len(words))] = f"new{pick.randrange(10 ** 6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)
    out = []
    for group, length in enumerate([5, 9, 40, 130, 400, 2500]):
        base = [f"w{group}x{pick.randrange(400)}" for _ in range(length)]
        out += [varied(100 * group + i, base, i % 5 * length // 150) for i in range(12)]
    notice = " ".join(f"notice{i}" for i in range(50))
    out += [notice + " " + varied(900 + i, [f"own{i}y{j}" for j in range(60)], 0)
            for i in range(12)]
    return [*out, out[30].upper().replace(" ", "\n\t"), "", None, " \n", "one two", "ONE  two"]


def test_similar_documents_match_a_comparison_of_all_pairs(spark, texts):
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[40]), (None, "alone without an id")]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows],
                                 "doc_id long, text string, node int, tile string")
    got = sorted(((r.doc_id, r.n_shingles, r.component_id) for r in
                  jaccard_join.similar_documents(docs).collect()), key=str)

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()

    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None),
                       default=None) for g in set(group)}
    wanted = sorted(((i, len(s), smallest[g]) for (i, _), s, g in zip(rows, sets, group)), key=str)
    assert got == wanted
    assert jaccard_join.similar_documents(docs.limit(0)).count() == 0


def test_linked_sets_always_meet_in_a_tile():
    pick = np.random.default_rng(1)
    for size in [*range(1, 60), 200, 1000, 6000]:
        whole = np.unique(pick.integers(0, 2 ** 63, size, dtype=np.uint64))
        for lost in range(15 * len(whole) // 100 + 1):  # the most that 85 % allow
            part = np.delete(whole, pick.choice(len(whole), lost, replace=False))
            met = set(jaccard_join.tile_keys(whole)) & set(jaccard_join.tile_keys(part))
            assert met or lost == 0
            if size > 100:
                break


def brute_tree(conversations: dict[int, list]) -> list:
    members, ends, children = defaultdict(set), defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv)
        ends[tuple(turns)].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = len(node[-1][1].encode()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * own + sum(saved[c] for c in children[node])
    return [(min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]),
             leaves[n], saved[n], hashlib.sha256(",".join(
                 map(str, sorted(ends.get(n, [])))).encode()).hexdigest())
            for n, m in members.items()]


def test_prefix_tree_matches_brute_force(spark):
    pick = random.Random(11)
    made = {i: [("user" if t % 2 else "tool", pick.choice(["é", "bb", ""])) for t in
                range(pick.randrange(7))] for i in range(150)}
    # One long conversation, and others that leave it at many depths.
    long = [("user", str(t)) for t in range(70)]
    made |= {200 + i: long[:i * 3] + [("user", "own")] * (i % 3) for i in range(24)}
    frame = spark.createDataFrame(
        [(c, [{"role": r, "text": t} for r, t in turns]) for c, turns in made.items()],
        "conv_id long, turns array<struct<role:string,text:string>>")
    got = [tuple(r) for r in conversation_trie.prefix_tree(frame).collect()]
    assert sorted(got, key=str) == sorted(brute_tree(made), key=str)
    assert conversation_trie.prefix_tree(frame.limit(0)).count() == 0


def test_turns_are_ordered_and_filled(spark):
    rows = [(1, 2, "user", "b"), (1, None, None, "first"), (1, 2, "user", "a"), (1, 3, "x", None),
            (None, 1, "user", "lost"), (2, 1, "user", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: [tuple(t) for t in r.turns]
           for r in conversation_trie.whole_conversations(turns).collect()}
    assert got == {1: [("", "first"), ("user", "a"), ("user", "b"), ("x", "")], 2: [("user", "a")]}
