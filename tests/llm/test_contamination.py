"""Benchmark passages in documents, against a plain search (all texts are made up for the tests)."""

from __future__ import annotations

import random
import re

from lookalike.llm import contamination
from lookalike.llm.contamination import find_contamination, remove_contamination

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items, window):
    words, hit, found = words_of(text), set(), set()
    for item, passage in items:
        known = words_of(passage)
        width = min(window, len(known))
        runs = {tuple(known[i : i + width]) for i in range(len(known) - width + 1)} if known else set()
        for i in range(len(words) - width + 1):
            if tuple(words[i : i + width]) in runs:
                hit |= set(range(i, i + width))
                found |= {str(item)} - {"None"}
    return len(words), len(hit), sorted(found)


def test_contamination_equals_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(contamination, "SEGMENT", 7)
    rng = random.Random(5)
    vocabulary = ["The", "cat", "sat", "É", "é", "9", "x1", "日本", "on", "Mat"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "_", "-\t"]) for _ in range(n))
    items = [(i, text(rng.choice([2, 4, 5, 9, 30]))) for i in range(12)]
    items += [(12, items[5][1]), (13, ""), (14, None), (None, "cat sat 9 9"), (10, "the cat")]
    docs = [(i, text(rng.choice([0, 1, 3, 40, 90])), "a") for i in range(60)]
    docs += [(i, text(9) + (items[i % 12][1] + " ") * 3 + text(9), "b") for i in range(60, 90)]
    docs += [(90, None, "c"), (None, items[3][1], "d"), (None, items[4][1], "e"), (7, items[4][1], "f"), docs[61], docs[61]]
    # Extra columns whose names clash with results and with columns of the benchmark.
    documents = spark.createDataFrame(docs, "doc_id long, text string, n_hit string").selectExpr("*", "1 AS item_id", "'x' AS passage", "2 AS width")
    benchmark = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "'x' AS doc_id")
    found = find_contamination(documents, benchmark, window=5).collect()
    key = lambda row: (row[0] is None, row[0] or 0, row[1] or "", *map(str, row[2:]))
    got = sorted([(r.doc_id, r.text, r.n_words, r.n_hit, r["items"]) for r in found], key=key)
    expected = sorted([(i, t, *plain(t, items, 5)) for i, t, _ in docs], key=key)
    assert got == expected
    assert sum(n > 0 for *_, n, _ in got) > 20


def test_removal_cuts_passages_and_drops_documents_full_of_them(spark):
    benchmark = spark.createDataFrame([(1, "one TWO three four")], "item_id long, text string")
    rows = [
        (1, "(A) b, c d - One two: THREE four! e f. ", ), (2, "one two three four five"), (3, "a b c"), (4, None), (5, "one two three"),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = find_contamination(documents, benchmark, window=3)
    left = {r.doc_id: r.text for r in remove_contamination(found, drop_share=0.5).collect()}
    assert left == {1: "(A) b, c d - e f. ", 3: "a b c", 4: None}


def test_contamination_of_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    alone = find_contamination(documents, benchmark.limit(0)).collect()
    assert [(r.n_words, r.n_hit, r.spans, r["items"]) for r in alone] == [(2, 0, [], [])]
    assert find_contamination(documents.limit(0), benchmark).collect() == []
