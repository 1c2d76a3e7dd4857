"""Shared beginnings of conversations: a prefix trie over a table of turns, and what caching it would save.

A node of the trie is a sequence of first turns that at least one conversation
begins with. Conversations and nodes are never gathered: turns are put into one
order over all partitions, and whatever has to flow along that order (places,
hashes of all turns so far) crosses partition borders as a few numbers each.

Figures of whole subtrees come from the conversations as well. The smallest
conversation of a node owns it, and what it owns is always the last part of its
turns. So a subtree's total is what all conversations through its top own, less
what the owner of the top has above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lookalike.operators.components import cut_lineage
from lookalike.operators.sizing import maybe_broadcast
from lookalike.llm.text import BASE, INVERSE

#: Nodes of one conversation that are added up in one go.
STRETCH = 4096
#: Arcs from one such stretch to the next that are sent to all tasks.
ARCS_AT_ONCE = 1 << 18
#: Characters of conversation ids that are put together before they meet others of their node.
IDS_AT_ONCE = 1 << 16
MASK = 2**64 - 1


def _in_order(rows: DataFrame, *keys: Column | str, then: tuple[Column | str, ...] = ()) -> DataFrame:
    """Rows in one order from partition to partition; ``then`` orders those that are equal in ``keys``."""
    return rows.repartitionByRange(*keys).sortWithinPartitions(*keys, *then)


class _Turns:
    """Follows conversations through the turns of one partition: how many there were, and the hashes of all so far."""

    def __init__(self, conv: int | None = None, count: int = 0, first: int = 0, second: int = 0) -> None:
        self.conv, self.count, self.hashes = conv, count, [first, second]

    def step(self, batch: pa.RecordBatch) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
        """Place of each turn, and the hashes of the turns up to it and before it."""
        conv = batch.column("conv").to_numpy()
        new = np.append(conv[0] != self.conv, conv[1:] != conv[:-1])
        starts = np.flatnonzero(np.append(True, new[1:]))
        run = np.cumsum(np.append(True, new[1:])) - 1
        place = np.arange(len(conv)) - starts[run]
        continued = (run == 0) & (not new[0])
        power = lambda base: np.cumprod(np.append(np.uint64(1), np.full(len(conv), base, np.uint64)))[: len(conv)]
        up, down = power(BASE), power(INVERSE)
        until, before = [], []
        for lane, known in enumerate(self.hashes):
            codes = batch.column(f"code{lane}").to_numpy().view(np.uint64)
            sums = np.append(np.uint64(0), np.cumsum(codes * up))
            ends = [(sums[1:] - sums[starts][run]) * down[starts][run], (sums[:-1] - sums[starts][run]) * down[starts][run]]
            factor, offset = np.uint64(pow(BASE, self.count, 2**64)), np.uint64(known)
            for kept, end in zip((until, before), ends):
                kept.append(np.where(continued, end * factor + offset, end))
        place += np.where(continued, self.count, 0) + 1
        self.conv, self.count, self.hashes = int(conv[-1]), int(place[-1]), [int(lane[-1]) for lane in until]
        return place, until, before


def _follow_turns(ordered: DataFrame) -> DataFrame:
    """Turns in order with ``place``, hashes ``until0/1`` and ``before0/1``, and whether they are their conversation's ``last``."""

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, part = _Turns(), None
        for batch in batches:
            if len(batch):
                part = batch.column("part")[0].as_py()
                state.step(batch)
        if part is not None:
            row = [part, state.count, *[h - (h >> 63 << 64) for h in state.hashes]]
            yield pa.RecordBatch.from_arrays([pa.array([value], pa.int64()) for value in row], ["part", "count", "hash0", "hash1"])

    parted = ordered.withColumn("part", F.spark_partition_id())
    # Only the last conversation of a partition can go on in the next one.
    convs = {r.part: r for r in parted.groupBy("part").agg(F.min("conv").alias("first"), F.max("conv").alias("last")).collect()}
    lasts = F.array(*[F.lit(convs[i].last if i in convs else None).cast("bigint") for i in range(max(convs, default=0) + 1)])
    edges = parted.where(F.col("conv") == F.get(lasts, F.col("part"))).select("part", "conv", "code0", "code1").mapInArrow(ends, "part bigint, count bigint, hash0 bigint, hash1 bigint")
    carried, state, follows = {}, _Turns(), {}
    rows = sorted(edges.collect())
    for row, after in zip(rows, [*rows[1:], None]):
        first, last = convs[row.part].first, convs[row.part].last
        carried[row.part] = (state.conv, state.count, *state.hashes)
        follows[row.part] = after and convs[after.part].first
        hashes = [row.hash0 & MASK, row.hash1 & MASK]
        if first == last == state.conv:  # the whole partition continues one conversation
            hashes = [(old + pow(BASE, state.count, 2**64) * new) & MASK for old, new in zip(state.hashes, hashes)]
            state = _Turns(last, state.count + row["count"], *hashes)
        else:
            state = _Turns(last, row["count"], *hashes)

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, held = None, None
        for batch in batches:
            if not len(batch):
                continue
            part = batch.column("part")[0].as_py()
            state = state or _Turns(*carried[part])
            place, until, before = state.step(batch)
            if held is not None:
                yield _closed(held, batch.column("conv")[0].as_py())
            new = [pa.array(place)] + [pa.array(x.view(np.int64)) for x in (*until, *before)]
            held = pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, "place", "until0", "until1", "before0", "before1"])
        if held is not None:
            yield _closed(held, follows[held.column("part")[0].as_py()])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in parted.schema)
    return parted.mapInArrow(follow, f"{schema}, place bigint, until0 bigint, until1 bigint, before0 bigint, before1 bigint, last boolean")


def _closed(batch: pa.RecordBatch, next_conv: int | None) -> pa.RecordBatch:
    conv = batch.column("conv").to_numpy()
    last = np.append(conv[1:] != conv[:-1], next_conv is None or conv[-1] != next_conv)
    return pa.RecordBatch.from_arrays([*batch.columns, pa.array(last)], [*batch.schema.names, "last"])


def _named(turns: DataFrame, columns: tuple[str, str, str, str]) -> DataFrame:
    """``conv``, ``turn``, ``role`` and ``text`` of turns that belong to a conversation, and two hashes of role and text."""
    conv, turn, role, text = (F.col(c) for c in columns)
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    return turns.where(conv.isNotNull()).select(
        conv.cast("bigint").alias("conv"), turn.alias("turn"), role.alias("role"), text.alias("text"),
        F.xxhash64(role, text).alias("code0"), F.xxhash64(text, F.lit(1), role).alias("code1"),
    )


def _ordered_turns(named: DataFrame, *kept: str) -> DataFrame:
    """``conv``, the hashes of each turn, and what is ``kept``, in the order of conversations and turns."""
    # Turns with equal numbers may be many, so the beginning of their text parts them.
    ordered = _in_order(named, "conv", "turn", "role", F.substring("text", 1, 32), then=("text",))
    return cut_lineage(ordered.select("conv", "code0", "code1", *kept))


def number_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``(conv_id, place, role, text)``: turns with their place in the conversation, from 1.

    They are ordered by turn number (NULL first), then role and text, which are
    empty where NULL. Turns with a NULL conversation are left out.
    """
    ordered = _ordered_turns(_named(turns, (conv_col, turn_col, role_col, text_col)), "role", "text")
    return _follow_turns(ordered).select(F.col("conv").alias(conv_col), "place", F.col("role").alias(role_col), F.col("text").alias(text_col))


def _coded_turns(turns: DataFrame, columns: tuple[str, str, str, str]) -> DataFrame:
    """Turns as :func:`_follow_turns` gives them, with the length ``chars`` of their texts.

    Texts are read once and replaced by their hashes. Only where different turns
    have one number are they read again, since their order is that of the texts.
    """
    named = _named(turns, columns)
    rows = cut_lineage(named.select("conv", "turn", "code0", "code1", F.char_length("text").cast("bigint").alias("chars")))
    differ = (F.min("code0") != F.max("code0")) | (F.min("code1") != F.max("code1"))
    tied = rows.groupBy("conv", "turn").agg(differ.alias("differ")).where("differ")
    tied = cut_lineage(tied.select(F.col("conv").alias("tied_conv"), F.col("turn").alias("tied_turn")))
    same = (F.col("conv") == F.col("tied_conv")) & F.col("turn").eqNullSafe(F.col("tied_turn"))
    tie = F.lit(0).alias("tie")
    if not tied.isEmpty():
        texts = named.join(maybe_broadcast(tied, 64), same, "left_semi")
        ties = _follow_turns(_ordered_turns(texts, "turn")).groupBy(
            F.col("conv").alias("tied_conv"), F.col("turn").alias("tied_turn"), F.col("code0").alias("tied0"), F.col("code1").alias("tied1")
        ).agg(F.min("place").alias("tie"))
        rows, tie = rows.join(ties, same & (F.col("code0") == F.col("tied0")) & (F.col("code1") == F.col("tied1")), "left"), "tie"
    return _placed(rows.select("conv", "turn", tie, "code0", "code1", "chars"), "turn", "tie")


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """Hashed turns in the given order within their conversations, followed once and written."""
    return cut_lineage(_follow_turns(cut_lineage(_in_order(rows, "conv", *order).select("conv", "code0", "code1", "chars"))))


def turn_codes(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``(conv_id, place, code0, code1, chars)``: like :func:`number_turns`, with hashes and a length for role and text.

    Conversations can be put together anew from these rows and given to
    :func:`trie_of_codes`, so that no text is moved.
    """
    return _coded_turns(turns, (conv_col, turn_col, role_col, text_col)).select(F.col("conv").alias(conv_col), "place", "code0", "code1", "chars")


def trie_of_codes(codes: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id") -> DataFrame:
    """:func:`prefix_trie` of turns given as by :func:`turn_codes`, each with its own place in the conversation."""
    return _trie(_placed(codes.withColumnRenamed(conv_col, "conv"), "place"), conversations, conv_col)


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one of all conversations on.

    Turns are equal if role and text are; both are empty where NULL, and turns
    are ordered as in :func:`number_turns`. ``conversations`` may name more
    conversations, without turns. Returns ``conv_id``, the smallest conversation
    that begins so, and ``depth``, the number of turns, which together tell
    nodes apart; ``parent_conv_id``; ``n_convs``, the conversations that begin so;
    ``n_children``; over the node and all below it ``n_leaves``, those without
    children, and ``saved``, the characters of each last turn times the
    conversations but one that share it; and ``ends_sha256``, a SHA-256 of the
    ids, ascending and joined by commas, of the conversations that end there.
    Repeated rows are repeated turns. Without conversations there are no nodes.
    Sequences are told apart by 128 bits of hash.
    """
    return _trie(_coded_turns(turns, (conv_col, turn_col, role_col, text_col)), conversations, conv_col)


def _trie(places: DataFrame, conversations: DataFrame | None, conv_col: str) -> DataFrame:
    """The trie of turns that :func:`_follow_turns` has gone through."""
    places = places.withColumnRenamed("place", "depth")
    known = places.where("depth = 1").select("conv")
    silent = known.limit(0)
    if conversations is not None:
        named = conversations.select(F.col(conv_col).cast("bigint").alias("conv")).where("conv IS NOT NULL").distinct()
        silent = cut_lineage(named.join(known, "conv", "left_anti"))

    key, above = ["depth", "until0", "until1"], ["depth", "before0", "before1"]
    zero = F.lit(0).cast("bigint")
    end = F.when(F.col("last"), F.col("conv"))
    members = [F.min("conv").alias("conv"), F.count("*").alias("n_convs"), F.count(end).alias("n_ends"), F.min(end).alias("end")]
    nodes = places.groupBy(*key).agg(*members, *[F.min(c).alias(c) for c in ("chars", "before0", "before1")])
    root = known.withColumn("last", F.lit(False)).union(silent.withColumn("last", F.lit(True))).agg(*members).where("n_convs > 0")
    nothing = [zero.alias(c) for c in key]
    root = root.select(*nothing, "conv", "n_convs", "n_ends", "end", *[zero.alias(c) for c in ("chars", "before0", "before1")])
    nodes = cut_lineage(nodes.union(root))
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("before0").alias("until0"), F.col("before1").alias("until1"))
    nodes = nodes.join(children.agg(F.count("*").alias("n_children")), key, "left").fillna(0, ["n_children"])
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("until0").alias("before0"), F.col("until1").alias("before1"), F.col("conv").alias("parent"))
    nodes = nodes.withColumn("own", (F.col("n_convs") - 1) * F.col("chars")).join(parents, above, "left")
    nodes = cut_lineage(nodes.drop("before0", "before1", "chars"))

    owned = nodes.groupBy("conv").agg(F.sum(F.when(F.col("n_children") == 0, 1).otherwise(0)).alias("leaves"), F.sum("own").alias("saved"))
    sums = [F.sum(c).alias(c) for c in ("leaves", "saved")]
    below = places.select("conv", *key).join(owned, "conv").groupBy(*key).agg(*sums).union(owned.agg(*sums).select(*nothing, "leaves", "saved"))
    # Where one conversation ends, its id is all there is to digest.
    shared = maybe_broadcast(nodes.where("n_ends > 1").select(*key), 64)
    ends = _ends(places.where("last").select(*key, "conv").union(silent.select(*nothing, "conv")).join(shared, key, "left_semi"), key)
    alone = F.sha2(F.coalesce(F.col("end").cast("string"), F.lit("")).cast("binary"), 256)
    return _owned_above(nodes).join(below, key).join(ends, key, "left").select(
        F.col("conv").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children",
        F.col("leaves").alias("n_leaves"), (F.col("saved") - F.col("above")).alias("saved"), F.coalesce("ends_sha256", alone).alias("ends_sha256"),
    )


def _owned_above(nodes: DataFrame) -> DataFrame:
    """Nodes with ``above``, the sum of ``own`` over those with the same owner and a smaller depth."""
    nodes = nodes.withColumn("stretch", F.floor(F.col("depth") / STRETCH))
    before = lambda window: F.coalesce(F.sum("own").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    arcs = nodes.groupBy("conv", "stretch").agg(F.sum("own").alias("own")).withColumn("earlier", before(Window.partitionBy("conv").orderBy("stretch")))
    arcs = cut_lineage(arcs.where("earlier > 0").select("conv", "stretch", "earlier"))
    nodes = nodes.withColumn("above", before(Window.partitionBy("conv", "stretch").orderBy("depth")))
    nodes = nodes.join(maybe_broadcast(arcs, 1, ARCS_AT_ONCE), ["conv", "stretch"], "left")
    return nodes.withColumn("above", F.col("above") + F.coalesce("earlier", F.lit(0))).drop("stretch", "earlier")


def _ends(last: DataFrame, key: list[str]) -> DataFrame:
    """Digest of the conversations that end at each node.

    Ids are joined where they stand in order, so that the conversations of a
    node with very many copies reach the task that digests them as few rows.
    """
    schema = "depth bigint, until0 bigint, until1 bigint"

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, int, str]]:
        for batch in batches:
            columns = [batch.column(c).to_numpy() for c in (*key, "conv")]
            changed = np.any([c[1:] != c[:-1] for c in columns[:3]], axis=0)
            edges = [0, *(np.flatnonzero(changed) + 1).tolist(), len(batch)]
            for a, b in zip(edges, edges[1:]):
                for at in range(a, b, IDS_AT_ONCE // 16):
                    ids = columns[3][at : min(b, at + IDS_AT_ONCE // 16)].tolist()
                    yield tuple(int(c[at]) for c in columns[:3]), ids[0], ",".join(map(str, ids))

    def table(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for node, first, ids in runs(b for b in batches if len(b)):
            held.append((*node, first, ids))
            if len(held) >= 1024:
                yield table(held, [*key, "first", "ids"])
                held = []
        if held:
            yield table(held, [*key, "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state, done = None, None, []
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in (*key, "ids"))):
                if row[:3] != node:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = row[:3], hashlib.sha256(row[3].encode())
                else:
                    state.update(b"," + row[3].encode())
            if done:
                yield table(done, [*key, "ends_sha256"])
                done = []
        if node:
            yield table([(*node, state.hexdigest())], [*key, "ends_sha256"])

    joined = _in_order(last.select(*key, "conv"), *key, "conv").mapInArrow(join, f"{schema}, first bigint, ids string")
    return joined.repartition(*key).sortWithinPartitions(*key, "first").mapInArrow(digest, f"{schema}, ends_sha256 string")
