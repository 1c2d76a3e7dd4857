"""Removal of repeated lines, passages and byte strings, and the similarity join, against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lookalike.llm import exchange, substrings
from lookalike.llm.jaccard import link_jaccard, narrow, widen
from lookalike.llm.lines import remove_repeated_lines
from lookalike.llm.passages import remove_repeated_passages
from lookalike.llm.substrings import remove_repeated_substrings

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, n_words string, shard int, document string"


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: copies, near copies, shared passages, periodic, empty, NULL and very long ones."""
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcdeéß𝄞") for _ in range(draw.randint(1, 7)))
    write = lambda n: "".join(word() + draw.choice("     \n\t") for _ in range(n))
    base, passage = write(300), write(60)
    found: dict[int, str | None] = {0: None, 1: "", 2: " \n ", 3: "one", 4: "One", 5: "a b c d", 6: "x" * 900, 7: "ab " * 400}
    for i in range(8, 40):
        words = base.split(" ")
        for _ in range(draw.randint(0, 12)):
            words[draw.randrange(len(words))] = word()
        found[i] = draw.choice([base, " ".join(words), write(80) + passage + write(40), write(150), passage])
    found[40] = write(40_000) + base + write(1000)
    found[41] = "\n".join(["first line", "second line", "third line", "other"] * 3)
    found[42] = "new\nfirst line\nsecond line\nthird line\nlast"
    return found


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, text, "clash", 5, "clash") for i, text in texts.items()]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(params=[1 << 23, 20_000], ids=["one shard", "many shards"])
def shard_bytes(request, monkeypatch):
    monkeypatch.setattr(exchange, "SHARD_BYTES", request.param)


def cover(n: int, starts, width: int) -> list[bool]:
    gone = [False] * n
    for start in starts:
        gone[start : start + width] = [True] * width
    return gone


def test_passages(documents, texts, shard_bytes):
    seen, expected = {}, {}
    for i, text in texts.items():
        words = WORD.findall(text or "")
        windows = [tuple(words[k : k + 13]) for k in range(len(words) - 12)]
        gone = cover(len(words), [k for k, w in enumerate(windows) if seen.get(w, i) < i], 13)
        for w in windows:
            seen.setdefault(w, i)
        expected[i] = (len(words), sum(gone), [w for w, g in zip(words, gone) if not g])
    result = remove_repeated_passages(documents)
    assert result.columns == ["doc_id", "text", "shard", "document", "n_words", "n_removed"]
    rows = {r.doc_id: (r.n_words, r.n_removed, WORD.findall(r.text or "")) for r in result.collect()}
    assert rows == expected
    assert sum(x[1] for x in expected.values()) > 100


def test_lines(documents, texts, shard_bytes):
    seen, expected = set(), {}
    for i, text in texts.items():
        lines = [] if text is None else text.split("\n")
        starts = []
        for k in range(len(lines) - 2):
            window = tuple(lines[k : k + 3])
            if WORD.search("\n".join(window)):
                if window in seen:
                    starts.append(k)
                seen.add(window)
        gone = cover(len(lines), starts, 3)
        expected[i] = (None if text is None else "\n".join(x for x, g in zip(lines, gone) if not g), len(lines), sum(gone))
    rows = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in remove_repeated_lines(documents).collect()}
    assert rows == expected
    assert rows[42][0] == "new\nlast"


def test_substrings(documents, texts, shard_bytes):
    data = {i: (text or "").encode() for i, text in texts.items()}
    counts = Counter(b[k : k + 400] for b in data.values() for k in range(len(b) - 399))
    for row in remove_repeated_substrings(documents).collect():
        b = data[row.doc_id]
        gone = cover(len(b), [k for k in range(len(b) - 399) if counts[b[k : k + 400]] > 1], 400)
        spans = sum(g and not before for before, g in zip([False, *gone], gone))
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(b), sum(gone), spans)
        assert bytes(row.kept) == bytes(x for x, g in zip(b, gone) if not g)


def test_substrings_behind_a_common_phrase(spark, monkeypatch):
    # Made-up texts that differ but for one phrase; every 40th one stands twice.
    draw = random.Random(12)  # gives a phrase whose hash is the smallest of most windows around it
    phrase = draw.randbytes(60).hex()
    data = [draw.randbytes(300).hex() + phrase + draw.randbytes(300).hex() for _ in range(6000)]
    data += data[::40]
    whole = substrings.merge_suffixes

    def bounded(length):
        merge = whole(length)

        def check(table):
            held = sum(len(x.as_py()) for x in table.column("rests"))
            assert held < 2 << 20, f"one task merges {held} bytes of suffixes"
            return merge(table)

        return check

    monkeypatch.setattr(substrings, "merge_suffixes", bounded)
    rows = remove_repeated_substrings(spark.createDataFrame(list(enumerate(data)), "doc_id long, text string")).collect()
    copied = {text for text, n in Counter(data).items() if n > 1}
    assert {r.doc_id: (r.n_removed, bytes(r.kept)) for r in rows} == {
        i: (len(text), b"") if text in copied else (0, text.encode()) for i, text in enumerate(data)
    }


def test_similarity_join(documents, texts, shard_bytes):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = {}
    for i, text in texts.items():
        words = WORD.findall((text or "").translate(lower))
        sets[i] = {tuple(words[k : k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    rows = {r.doc_id: (r.n_shingles, r.component_id) for r in link_jaccard(documents).collect()}
    assert rows == {i: (len(s), group[i]) for i, s in sets.items()}
    assert group[4] == 3 and group[1] == 1


def test_long_regular_words_and_lines_are_told_apart(spark):
    # Made-up Thue-Morse words, which a polynomial hash modulo 2**64 mixes up.
    a, b = ("".join(pair[i.bit_count() % 2] for i in range(2048)) for pair in ("ab", "ba"))
    texts = {1: f"{a} s t u", 2: f"{b} s t u", 3: f"{a} {b} {a} {a} {b} {b} {b} {a}", 4: f"{a.upper()} S t u", 5: f"{a}\nx\ny", 6: f"{b}\nx\ny"}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = {r.doc_id: (r.n_shingles, r.component_id) for r in link_jaccard(documents).collect()}
    assert rows == {1: (1, 1), 2: (1, 2), 3: (4, 3), 4: (1, 1), 5: (1, 5), 6: (1, 6)}
    assert {r.doc_id: r.text for r in remove_repeated_lines(documents).collect()} == texts


@pytest.mark.parametrize("operator", [remove_repeated_passages, remove_repeated_lines, remove_repeated_substrings, link_jaccard])
def test_empty_tables_and_missing_ids(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
    odd = [(None, "a b\nc d\ne f " * 90, "", 1, ""), (None, None, None, None, None), (7, "a b\nc d\ne f " * 90, "", 1, ""), (7, "a b\nc d\ne f " * 90, "", 1, "")]
    count = operator(spark.createDataFrame(odd, SCHEMA)).count()
    assert count == (2 if operator is link_jaccard else 4)


def test_packed_keys_come_back_without_their_last_bytes():
    keys = np.sort(np.random.default_rng(1).integers(0, 2**64, 5000, np.uint64, endpoint=False))
    keys[-1] = 2**64 - 1
    for width in (1, 5, 8):
        cut = np.uint64(64 - 8 * width)
        packed = narrow(keys, width)
        assert len(packed) == width * len(keys) and (widen(pa.py_buffer(packed), width) == keys >> cut << cut).all()
    assert len(widen(pa.py_buffer(narrow(keys[:0], 5)), 5)) == 0
