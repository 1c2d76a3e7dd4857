"""Classifier, packing, pieces, archives and vector searches against brute force, exact round trips or held-out labels."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lookalike.llm import neighbours
from lookalike.llm.archive import capture_histories, write_archives
from lookalike.llm.graph_index import SmallWorld, unit
from lookalike.llm.merge import decode, front_code, merge_runs
from lookalike.llm.neighbours import build_graph, nearest_vectors
from lookalike.llm.packing import pack_documents
from lookalike.llm.quality import fit_quality
from lookalike.llm.segmentation import Pieces, decode_pieces, encode_pieces, spellings
from lookalike.llm.vectors import link_vectors, unite

# Made-up texts with spaces of all kinds, markup, several scripts, and nothing at all.
TEXTS = [None, "", " ", "a", "it's  two   spaces\n\n\nand\tlines \n x", "naïve  café  —x\x1c y", "𝄞▁ ▁▁b 漢字かな", "<|endoftext|> 12345 ...",
         "word " * 3000, "q" * 5000, " lead and trail  "]


def test_quality_on_held_out_labels(spark, data_dir):
    documents, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_quality(documents, labels.where(~held_out), sample=1500)
    rows = model.score(documents.select("doc_id", "text")).join(labels, "doc_id").where(held_out).collect()
    assert np.mean([(r.score >= 0.7) == r.quality for r in rows]) > 0.97
    odd = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in model.score(odd).collect())
    assert fit_quality(odd, labels.limit(0)).score(odd).first().score == pytest.approx(0.5)


def test_packing_keeps_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [*TEXTS * 4, "one<|endoftext|> two <|endoftext|>", "<|endoftext|>", "half <|endof", "text|> other half"]
    documents = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    pieces, sequences = defaultdict(dict), defaultdict(dict)
    for r in pack_documents(documents, path).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length
        pieces[r.doc_id][r.start] = ids
        sequences[r.sequence_id][r.offset] = r.length
    for i, text in enumerate(texts):
        whole = [x for _, part in sorted(pieces[i].items()) for x in part]
        assert whole == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    padding = 0
    for parts in sequences.values():
        used = 0
        for offset, length in sorted(parts.items()):
            assert offset == used
            used += length
        assert used <= 2048
        padding += 2048 - used if used & (used - 1) else 0
    assert padding < 0.01 * sum(len(x) for p in pieces.values() for x in p.values())


def test_pieces_are_the_best_and_decode_exactly(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces, spelled = Pieces(model), spellings(model)

    def every(word: bytes) -> list[float]:
        if not word:
            return [0.0]
        known = [(s, p) for p, (_, s) in pieces.scores.items() if word.startswith(p)]
        return sorted((s + rest for s, p in known for rest in every(word[len(p) :])), reverse=True)

    for word in (b" there", b" abcab", b" the"):
        found = pieces.segment(word, 6)
        assert [s for s, _ in found] == pytest.approx(every(word)[:6])
        assert all(b"".join(spelled[i] for i in ids) == word for _, ids in found)
    documents = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    rows = decode_pieces(encode_pieces(documents, model, n=3), model).collect()
    assert {r.doc_id for r in rows} == set(range(len(TEXTS)))
    assert all(r.text == (TEXTS[r.doc_id] or "") for r in rows)


def test_merging_front_coded_runs():
    draw = random.Random(5)
    strings = [bytes(draw.choice(b"ab\0") for _ in range(draw.randint(0, 9))) for _ in range(400)]
    for count in (1, 2, 7):
        runs = [sorted(strings[i::count]) for i in range(count)]
        merged = list(merge_runs([decode(*front_code(run)) for run in runs]))
        assert [s for *_, s in merged] == sorted(strings)
        for (_, _, a), (_, known, b) in zip(merged, merged[1:]):
            assert known == len(os.path.commonprefix([a, b]))
    assert list(merge_runs([])) == []


def test_archives_give_back_every_page(spark, scratch_dir):
    # Made-up pages: equal payloads above and below the limit for revisits, odd addresses, NULLs.
    long = "é" * 600
    pages = [(1, "http://b.example/x", long), (2, "http://a.example/", long), (3, "http://b.example/x", "short"), (4, None, "short"),
             (5, "http://[bad/ \r\n?q", None), (None, "http://a.example/", long), (9, "http://b.example/x", long)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    rows = capture_histories(write_archives(table, f"file://{scratch_dir}/archives", "2026-01-01T00:00:00Z")).orderBy("part", "place").collect()
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest) for r in rows) == Counter(
        (i, len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest()) for i, _, h in pages
    )
    assert {r.page_id: r.refers_to for r in rows if r.record_type == "revisit"} == {1: 9, 2: 9}
    assert [r.page_id for r in rows if r.url == "http://b.example/x"] == [1, 3, 9]
    empty = write_archives(table.limit(0), f"file://{scratch_dir}/none", "2026-01-01T00:00:00Z")
    assert capture_histories(empty).count() == 0


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors: tight groups, exact copies, and ones without a direction."""
    draw = np.random.default_rng(4)
    centers = draw.normal(size=(40, 16))
    rows = [(i, (centers[i % 40] + draw.normal(size=16) * (0.15 if i % 3 else 0.6)).tolist()) for i in range(600)]
    rows += [(600 + i, rows[50][1]) for i in range(12)]
    odd = [(700, None), (701, [0.0] * 16), (702, [float("nan")] * 16), (703, [None] * 16), (704, [1.0, 2.0]), (705, []), (750, [float("inf")] * 16)]
    return dict(rows), spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(3)


def _cosines(rows: dict[int, list[float]]) -> tuple[np.ndarray, np.ndarray]:
    ids, x = np.array(list(rows)), np.array(list(rows.values()))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    return ids, x @ x.T


def test_linked_vectors(vectors):
    rows, table = vectors
    ids, near = _cosines(rows)
    link = (near >= 0.9) & ~np.eye(len(ids), dtype=bool)
    group = ids.copy()
    for _ in ids:
        group = np.array([min([g, *group[row]]) for g, row in zip(group, link)])
    expected = {int(i): (int(n), int(g)) for i, n, g in zip(ids, link.sum(1), group)} | {i: (0, i) for i in (700, 701, 702, 703, 704, 705, 750)}
    found = link_vectors(table).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)
    assert link_vectors(table.limit(0)).count() == 0


def test_large_group_of_near_copies_is_searched_in_bounded_memory():
    draw = np.random.default_rng(6)
    copies = unit(1 + 0.05 * draw.normal(size=(4000, 16)))
    graph = SmallWorld.build(copies)
    tracemalloc.start()
    for _ in graph.within(copies[:512], 0.9):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 << 20
    assert sum(int((near >= 0.9).sum()) for *_, near in graph.within(copies[:512], 0.9)) == 512 * 4000


def test_uniting_linked_places():
    draw = np.random.default_rng(8)
    a, b = draw.integers(0, 300, (2, 200))
    expected = np.arange(300)
    for _ in range(300):
        for x, y in zip(a, b):
            expected[x] = expected[y] = min(expected[x], expected[y])
    root = np.arange(300)
    for k in range(0, 200, 50):
        unite(root, a[k : k + 50], b[k : k + 50])
    assert (root == expected).all()


def test_nearest_vectors(vectors):
    rows, table = vectors
    ids, near = _cosines(rows)
    found = defaultdict(list)
    for r in nearest_vectors(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    assert set(found) == {*range(0, 601, 50), }
    hits = 0
    for query, answer in found.items():
        row = near[np.flatnonzero(ids == query)[0]].round(12)
        order = [int(i) for i in ids[np.lexsort((ids, -row))] if i != query][:5]
        hits += len(set(order) & {i for i, _ in answer})
        assert len(answer) == 5 and [s for _, s in answer] == sorted((s for _, s in answer), reverse=True)
    assert hits >= 0.9 * 5 * len(found)
    assert nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_nearest_vectors_in_islands(spark, monkeypatch):
    # Made-up groups, each larger than a neighbour list, so that no way leads from one to another.
    monkeypatch.setattr(neighbours, "LEAST_SHARDS", 1)
    draw = np.random.default_rng(9)
    x = np.repeat(draw.normal(size=(250, 16)), 25, axis=0) + 0.01 * draw.normal(size=(6250, 16))
    table = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
    found = nearest_vectors(table, F.col("vec_id") % 25 == 0).collect()
    assert len(found) == 250 * 5
    assert all(r.vec_id // 25 == r.query_id // 25 for r in found)


def test_descent_finds_the_true_neighbours_in_a_large_shard(spark):
    draw = np.random.default_rng(10)
    x = draw.normal(size=(20_000, 6)) @ draw.normal(size=(6, 24))
    packed = spark.createDataFrame([(24, 0, x.tobytes())], "length int, shard int, vectors binary")
    sample = draw.choice(len(x), 300, replace=False)
    true = np.argsort(-(unit(x[sample]) @ unit(x).T), axis=1)[:, 1:11]

    def recall(rounds):
        lists = {r.place: r.near for r in build_graph(packed, rounds=rounds).where(F.col("place").isin(sample.tolist())).collect()}
        return np.mean([np.isin(row, lists[place]).mean() for place, row in zip(sample.tolist(), true)])

    assert recall(0) < 0.1
    assert recall(10) > 0.9
