"""The prefix trie of conversations against a plain one (all turns are made up for the tests)."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from lookalike.llm import prefixes
from lookalike.llm.prefixes import number_turns, prefix_trie, trie_of_codes, turn_codes

SCHEMA = "conv_id long, turn long, role string, text string"


def in_place(rows):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv: [(r, t) for _, _, r, t in sorted(found)] for conv, found in turns.items()}


def plain(rows, silent=()):
    turns = in_place(rows) | {c: [] for c in silent}
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv in sorted(turns):
        for d in range(len(turns[conv]) + 1):
            members[tuple(turns[conv][:d])].append(conv)
            if d:
                children[tuple(turns[conv][: d - 1])].add(turns[conv][d - 1])
        ends[tuple(turns[conv])].append(conv)
    total = {}
    for node in sorted(members, key=len, reverse=True):
        below = [total[(*node, turn)] for turn in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        total[node] = (sum(b[0] for b in below) or 1, own + sum(b[1] for b in below))
    return {
        (members[n][0], len(n), members[n[:-1]][0] if n else None, len(members[n]), len(children[n]), *total[n],
         sha256(",".join(map(str, ends[n])).encode()).hexdigest())
        for n in members
    }


@pytest.mark.parametrize("arcs", [1 << 18, 60])
def test_the_trie_equals_a_plain_one(spark, monkeypatch, arcs):
    monkeypatch.setattr(prefixes, "ARCS_AT_ONCE", arcs)
    monkeypatch.setattr(prefixes, "STRETCH", 16)
    monkeypatch.setattr(prefixes, "IDS_AT_ONCE", 64)
    rng = random.Random(4)
    say = lambda: (rng.choice(["user", "bot", None]), rng.choice(["hi", "yes", "né", "", None]))
    rows = [(conv * 7 % 100, turn, *say()) for conv in range(100) for turn in range(rng.choice([1, 2, 4, 6]))]
    rows += [(conv, turn, "user", f"same {turn}") for conv in range(200, 260) for turn in range(3)]  # copies
    rows += [(300, turn, "user", str(turn % 3)) for turn in range(300)]  # a very long one
    rows += [(300, None, "bot", "b"), (300, None, "bot", "a"), (None, 1, "user", "x"), (-5, 2, "user", "hi"), rows[3], rows[3]]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS node", "'x' AS conv").repartition(5)
    silent = spark.createDataFrame([(2000,), (900,), (0,)], "conv_id long")
    found = [tuple(r) for r in prefix_trie(table, silent).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain(rows, silent=[2000, 900])
    placed = {(r.conv_id, r.place): (r.role, r.text) for r in number_turns(table).collect()}
    assert placed == {(conv, i + 1): turn for conv, turns in in_place(rows).items() for i, turn in enumerate(turns)}


def test_tries_without_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(none).collect() == []
    ids = spark.createDataFrame([(3,), (2,)], "conv_id long")
    assert {tuple(r) for r in prefix_trie(none, ids).collect()} == plain([], silent=[2, 3])


def test_hashed_turns_can_be_put_together_anew(spark):
    rows = [(conv, turn, "user", f"{conv % 3} {turn}") for conv in range(9) for turn in range(4)] + [(4, 2, "user", "b"), (4, 2, "bot", "c"), (4, None, "bot", None)]
    codes = turn_codes(spark.createDataFrame(rows, SCHEMA)).where("place != 2")
    kept = [(conv, place, *turn) for conv, turns in in_place(rows).items() for place, turn in enumerate(turns, 1) if place != 2]
    assert {tuple(r) for r in trie_of_codes(codes).collect()} == plain(kept)


def test_steps_do_not_grow_with_the_conversations(spark, monkeypatch):
    monkeypatch.setattr(prefixes, "ARCS_AT_ONCE", 16)
    context, jobs = spark.sparkContext, []
    for n in (20, 1000):
        rows = [(conv, turn, "user", str(conv // 3 ** (3 - turn))) for conv in range(n) for turn in range(4)]
        context.setJobGroup(f"trie of {n}", "")
        assert prefix_trie(spark.createDataFrame(rows, SCHEMA)).count() == len(plain(rows))
        jobs.append(len(context.statusTracker().getJobIdsForGroup(f"trie of {n}")))
    context.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[1] <= jobs[0] + 5
