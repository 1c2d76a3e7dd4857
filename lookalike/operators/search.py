"""Similarity search: radius joins and nearest neighbours over vector columns.

All searches are written as equi-joins so that Spark never evaluates a
Cartesian product:

* :func:`hashed_radius_join` joins rows that share a random-projection bucket
  in some hash table (locality-sensitive hashing). Which pairs are found is
  approximate; reported distances are exact.
* :func:`exact_radius_join` grids a few projections at a width of at least the
  radius. A unit projection never increases a distance, so two points closer
  than the radius lie in adjacent cells; expanding the small side to its
  ``3^m`` neighbouring cells makes the equi-join lossless.
* :func:`hashed_nearest` / :func:`hashed_nearest_many` rank the rows sharing a
  bucket with each query; :func:`exact_nearest` ranks all rows.

The smaller side of a join (prototypes, probes, reference points) is broadcast
after its size has been counted. Two large sides are shuffled:
:func:`split_cells` first parts rows at gaps between feature values, then counts
the keys and splits crowded ones until none compares more than a set number of pairs.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lookalike.functions.vectors import distance_to_point, double_literal, euclidean
from lookalike.operators.hashing import HashModel
from lookalike.operators.sizing import BROADCAST_BYTES, maybe_broadcast, small_enough
from lookalike.sources.tables import work_root

# Rough bytes per broadcast row besides the vector: id, keys and payload.
_ROW_OVERHEAD = 512
# When both sides are shuffled: the most projections that rows of crowded cells are gridded by.
SPLIT_TO = 8
# Pairs of rows that one key of such a join compares, and rows that one key has and one task sorts.
MAX_PAIRS, MAX_ROWS = 4_000_000, 500_000
# Steps that the radius is divided into to find gaps between a feature's values, the most
# steps with values that are looked at, and the most stretches between gaps that are told apart.
GAP_STEPS, MAX_STEPS, MAX_STRETCHES = 8, 10_000, 32
# Features that are compared before the whole distance of two rows is.
QUICK_LOOKS = 6
# Every so many rows are compared with all queries to bound how far each one's neighbours are.
SAMPLE_STEP = 16
# Most combinations of few-valued features that a neighbour search tells apart.
COMBINATIONS = 10_000


def _row_bytes(dim: int, keys: int) -> int:
    return 8 * dim + 8 * keys + _ROW_OVERHEAD


def _fits(side: DataFrame, bound: int | None, row_bytes: int) -> bool:
    """Whether ``side`` may be broadcast: by its known row bound, else by a count."""
    if bound is not None:
        return bound * row_bytes <= BROADCAST_BYTES
    return small_enough(side, row_bytes)


def _first_shared_table(lkeys: Column, rkeys: Column, num_tables: int) -> Column:
    """Index of the first hash table where both bucket keys agree (NULL if none)."""
    expr = F.when(lkeys.getItem(0) == rkeys.getItem(0), F.lit(0))
    for t in range(1, num_tables):
        expr = expr.when(lkeys.getItem(t) == rkeys.getItem(t), F.lit(t))
    return expr


def _prefixed(df: DataFrame, id_col: str, vec_col: str, keep: Sequence[str], side: str) -> DataFrame:
    """Side columns under private names; payload travels as one struct so the
    optimizer tracks a single attribute instead of one alias per column."""
    cols = [F.col(id_col).alias(f"_{side}_id"), F.col(vec_col).alias(f"_{side}_vec")]
    if keep:
        cols.append(F.struct(*[F.col(k) for k in keep]).alias(f"_{side}_keep"))
    return df.select(*cols)


def _output(
    joined: DataFrame,
    left_id: str,
    right_id: str,
    left_keep: Sequence[str],
    right_keep: Sequence[str],
    keep_vectors: bool,
) -> DataFrame:
    cols = [F.col("_l_id").alias(left_id), F.col("_r_id").alias(right_id), "distance"]
    cols += [F.col(f"_l_keep.{k}").alias(k) for k in left_keep]
    cols += [F.col(f"_r_keep.{k}").alias(k) for k in right_keep]
    if keep_vectors:
        cols += [F.col("_l_vec").alias("vector_a"), F.col("_r_vec").alias("vector_b")]
    return joined.select(*cols)


def hashed_radius_join(
    left: DataFrame,
    right: DataFrame,
    model: HashModel,
    radius: float | None,
    left_id: str,
    right_id: str,
    left_vec: str = "features",
    right_vec: str = "features",
    left_keep: Sequence[str] = (),
    right_keep: Sequence[str] = (),
    keep_vectors: bool = False,
    distinct: bool = True,
    right_bound: int | None = None,
) -> DataFrame:
    """Pairs sharing a bucket in at least one table with distance strictly below ``radius``.

    Returns ``(left_id, right_id, distance, *left_keep, *right_keep)``. A pair
    found in several tables is kept only at its first shared table, so every
    pair of input rows appears at most once; with ``distinct`` repeated input
    rows also collapse to one row per ``(left_id, right_id, distance)``.
    ``radius=None`` keeps every candidate. ``right`` should be the smaller side;
    ``right_bound``, when the caller knows it (a ``limit``), bounds its rows
    without a count.

    With a radius, the grid of :func:`exact_radius_join` finds the close pairs
    and those without a common bucket are left out. That gives the same pairs
    as a join on the buckets, which at useful widths hold most of all pairs.
    """
    if radius is not None:
        return exact_radius_join(
            left, right, radius, model.dim, left_id, right_id, left_vec, right_vec, left_keep, right_keep,
            keep_vectors, distinct=distinct, right_bound=right_bound, shared_bucket=model,
        )
    if left_id == right_id:
        raise ValueError("left and right id columns need distinct names")
    dim, T = model.dim, model.num_tables
    lhs = _prefixed(left, left_id, left_vec, left_keep, "l")
    rhs = _prefixed(right, right_id, right_vec, right_keep, "r")
    keys = model.signature if model.projections == 1 else model.table_keys
    lhs = lhs.withColumn("_l_keys", keys("_l_vec"))
    rhs = rhs.withColumn("_r_keys", keys("_r_vec"))
    lex = lhs.select("*", F.posexplode("_l_keys").alias("_t", "_key"))
    rex = rhs.select("*", F.posexplode("_r_keys").alias("_t", "_key"))
    if _fits(right, right_bound, _row_bytes(dim, T * model.projections) * T):
        rex = F.broadcast(rex)
    joined = lex.join(rex, ["_t", "_key"], "inner")
    first = _first_shared_table(F.col("_l_keys"), F.col("_r_keys"), T)
    joined = joined.where(first == F.col("_t")).withColumn(
        "distance", euclidean("_l_vec", "_r_vec", dim)
    )
    out = _output(joined, left_id, right_id, left_keep, right_keep, keep_vectors)
    return out.dropDuplicates([left_id, right_id, "distance"]) if distinct else out


def grid_model(dim: int, radius: float, grid_dims: int = 4, seed: int = 7) -> HashModel:
    """One table of ``grid_dims`` random projections with cells a little wider than ``radius``."""
    width = float(radius) * (1.0 + 1e-9) + 1e-300
    return HashModel.random(dim, num_tables=1, bucket_length=width, seed=seed, projections=min(grid_dims, dim))


def _broadcast_cells(lhs: DataFrame, rhs: DataFrame, grid: HashModel) -> DataFrame:
    """Pairs of the same or adjacent cells in all projections, with the right side broadcast."""
    m = grid.projections
    lcells = grid.table_buckets("_l_vec", 0)
    rcells = grid.table_buckets("_r_vec", 0)
    lhs = lhs.withColumns({f"_g{j}": lcells[j] for j in range(m)})
    offsets = list(itertools.product((-1, 0, 1), repeat=m))
    offset_structs = F.array(
        *[F.struct(*[F.lit(o[j]).cast("bigint").alias(f"o{j}") for j in range(m)]) for o in offsets]
    )
    rhs = rhs.withColumns({f"_c{j}": rcells[j] for j in range(m)})
    rhs = rhs.select("*", F.explode(offset_structs).alias("_o"))
    rhs = rhs.withColumns({f"_g{j}": F.col(f"_c{j}") + F.col(f"_o.o{j}") for j in range(m)})
    rhs = rhs.drop("_o", *[f"_c{j}" for j in range(m)])
    return lhs.join(F.broadcast(rhs), [f"_g{j}" for j in range(m)], "inner")


def value_gaps(lhs: DataFrame, rhs: DataFrame, dim: int, width: float) -> tuple[Column, Column, list[int], int]:
    """What the values of single features tell about which rows can be close.

    Where no value lies for ``width`` or more, rows on the two sides of the gap
    are never closer than that. Features with few values, such as categories,
    have many gaps. Returns for each side the stretches between gaps that a row
    lies in, as one hash; the features that part the rows of a stretch further,
    the best first; and the number of rows.
    """
    step = width / GAP_STEPS
    steps = lambda vec: F.posexplode(F.transform(vec, lambda x: F.floor(x / F.lit(step)))).alias("i", "step")
    found = lhs.select(steps("_l_vec")).union(rhs.select(steps("_r_vec"))).groupBy("i", "step").agg(F.count("*").alias("n")).checkpoint()
    wide = found.groupBy("i", F.floor(F.col("step") / GAP_STEPS).alias("cell")).agg(F.sum("n").cast("double").alias("n"), F.count("*").alias("steps"))
    wide = wide.groupBy("i").agg(F.sum("n").alias("rows"), F.sum(F.col("n") * F.col("n")).alias("alike"), F.sum("steps").alias("steps")).collect()
    few = [r.i for r in wide if r.steps <= MAX_STEPS]
    values: dict[int, list[tuple[int, int]]] = {i: [] for i in few}
    for r in found.where(F.col("i").isin(few)).collect():
        values[r.i].append((r.step, r.n))
    starts, alike = {}, {}
    for r in wide:
        within = r.rows**2
        if r.i in values:
            at, n = np.array(sorted(values[r.i]), np.int64).T
            new = np.flatnonzero(np.append(True, np.diff(at.astype(np.float64)) > GAP_STEPS))
            new = new[:: -(-len(new) // MAX_STRETCHES)]
            within = (np.add.reduceat(n.astype(np.float64), new) ** 2).sum()
            if len(new) > 1:
                starts[r.i] = (at[new] * step).tolist()
        alike[r.i] = r.alike / within

    def stretches(vec: str) -> Column:
        # Half a step below the first value, so that rounding can't move a row across.
        parts = [_rank_sql(f"`{vec}`[{i}]", [x - step / 2 for x in bounds[1:]]) for i, bounds in sorted(starts.items())]
        # A key that is the same for all rows would make Spark plan a Cartesian product.
        return F.expr(f"xxhash64({', '.join([f'isnull(`{vec}`[0])', *parts])})")

    useful = sorted((i for i in alike if alike[i] < 0.5), key=alike.get)
    return stretches("_l_vec"), stretches("_r_vec"), useful, int(max((r.rows for r in wide), default=0))


def _rank_sql(value: str, bounds: list[float], first: int = 0) -> str:
    """SQL of the number of sorted ``bounds`` that are not above ``value``, by halving."""
    if not bounds:
        return str(first)
    half = len(bounds) // 2
    below, above = _rank_sql(value, bounds[:half], first), _rank_sql(value, bounds[half + 1 :], first + half + 1)
    return f"IF({value} < {double_literal(bounds[half])}, {below}, {above})"


def split_cells(lhs: DataFrame, rhs: DataFrame, grid: HashModel) -> tuple[DataFrame, DataFrame, int]:
    """Both sides with a ``_key`` under which each pair of close rows meets once, and a number of tasks.

    Rows start under the stretches of :func:`value_gaps`, which need no copies.
    The rows of each key are counted, and a key with more than :data:`MAX_PAIRS`
    pairs or :data:`MAX_ROWS` rows is split into cells by the next projection, which
    triples its right rows only. Rows whose key the other side lacks match nothing
    and are left out, so that they don't gather in one task. Single features that spread the rows well come first, then the
    projections of ``grid``. What is still crowded after the last one consists
    of rows that nearly all match each other. Such a cell is dealt into blocks,
    so that every pair of blocks is a key of its own.
    """
    work_root(lhs.sparkSession)
    lkey, rkey, features, rows = value_gaps(lhs, rhs, grid.dim, grid.bucket_length)
    left, right = lhs.withColumn("_key", F.array(lkey)), rhs.withColumn("_key", F.array(rkey))
    cells = lambda vec: [F.floor(F.col(vec)[i] / F.lit(grid.bucket_length)) for i in features] + grid.table_buckets(vec, 0)
    steps = list(zip(cells("_l_vec"), cells("_r_vec")))[: grid.projections]
    # The best features stand beside the vectors, for a quick look before the whole distance is computed.
    for k, i in enumerate(features[:QUICK_LOOKS]):
        left, right = left.withColumn(f"_l{k}", F.col("_l_vec")[i]), right.withColumn(f"_r{k}", F.col("_r_vec")[i])
    total = 0
    for j in range(len(steps) + 1):
        count = lambda side, name: side.where(F.size("_key") == j + 1).groupBy("_key").agg(F.count("*").alias(name))
        sizes = count(left, "_n_l").join(count(right, "_n_r"), "_key", "full").na.fill(0).checkpoint()
        pairs, many = F.col("_n_l") * F.col("_n_r"), F.col("_n_l") + F.col("_n_r") > MAX_ROWS
        heavy = (pairs > MAX_PAIRS) | (many & (pairs > 0))
        met = sizes.where(pairs > 0).select("_key")
        if j == 0 and small_enough(met, 256):
            left, right = (side.join(F.broadcast(met), "_key", "left_semi") for side in (left, right))
        else:
            alone = sizes.where(many & (pairs == 0)).select("_key")
            if not alone.isEmpty():
                left, right = (side.join(maybe_broadcast(alone, 256), "_key", "left_anti") for side in (left, right))
        crowded = sizes.where(heavy)
        sums = [F.sum(F.when(chosen, value)).alias(name) for name, chosen, value in (("light", ~heavy, pairs), ("heavy", heavy, pairs), ("copies", F.lit(j > 0), F.col("_n_r")))]
        known = sizes.agg(*sums).first()
        total += known.light or 0
        rows += known.copies or 0
        if not known.heavy:
            break
        if j == len(steps):
            total += known.heavy
            left, right = _dealt_blocks(left, right, crowded)
            break
        lcell, rcell = steps[j]
        left, right = (side.join(maybe_broadcast(crowded, 256), "_key", "left").withColumn("_split", F.col("_n_l").isNotNull()) for side in (left, right))
        left = left.withColumn("_key", F.when(F.col("_split"), F.concat("_key", F.array(lcell))).otherwise(F.col("_key")))
        near = F.when(F.col("_split"), F.array(*[rcell + o for o in (-1, 0, 1)])).otherwise(F.array(F.lit(0).cast("bigint")))
        right = right.withColumn("_step", F.explode(near))
        right = right.withColumn("_key", F.when(F.col("_split"), F.concat("_key", F.array("_step"))).otherwise(F.col("_key")))
        left, right = left.drop("_n_l", "_n_r", "_split"), right.drop("_n_l", "_n_r", "_split", "_step")
    default = int(lhs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return left, right, max(default, total // MAX_PAIRS + 1, rows // MAX_ROWS + 1)


def _dealt_blocks(left: DataFrame, right: DataFrame, crowded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of crowded cells under one key for each pair of a left and a right block."""
    block = math.isqrt(MAX_PAIRS)
    blocks = crowded.select("_key", *[F.ceil(F.col(n) / block).cast("int").alias(n) for n in ("_n_l", "_n_r")])
    sides = []
    for side, own, other, row in ((left, "_n_l", "_n_r", ("_l_id", "_l_vec")), (right, "_n_r", "_n_l", ("_r_id", "_r_vec"))):
        side = side.join(maybe_broadcast(blocks, 256), "_key", "left")
        mine = F.pmod(F.xxhash64(*row), F.col(own))
        side = side.withColumn("_mine", mine).withColumn("_met", F.explode(F.coalesce(F.sequence(F.lit(0), F.col(other) - 1), F.array(F.lit(0)))))
        pair = ["_mine", "_met"] if own == "_n_l" else ["_met", "_mine"]
        keyed = F.when(F.col(own).isNotNull(), F.concat("_key", F.array(*[F.col(c).cast("bigint") for c in pair])))
        sides.append(side.withColumn("_key", F.coalesce(keyed, "_key")).drop("_mine", "_met", "_n_l", "_n_r"))
    return sides[0], sides[1]


def _repeats(side: DataFrame, id_col: str, tasks: int) -> bool:
    """Whether an id stands in several rows.

    Ids are dealt to ``tasks`` first: counted before that, nearly every row
    would be a group of its own in the memory of the task that reads it.
    """
    return bool(side.select(id_col).repartition(tasks, id_col).groupBy(id_col).count().where("count > 1").limit(1).count())


def exact_radius_join(
    left: DataFrame,
    right: DataFrame,
    radius: float,
    dim: int,
    left_id: str,
    right_id: str,
    left_vec: str = "features",
    right_vec: str = "features",
    left_keep: Sequence[str] = (),
    right_keep: Sequence[str] = (),
    keep_vectors: bool = False,
    grid_dims: int = 4,
    seed: int = 7,
    distinct: bool = True,
    right_bound: int | None = None,
    shared_bucket: HashModel | None = None,
) -> DataFrame:
    """Every pair with Euclidean distance strictly below ``radius``; no pair is missed.

    The left side keeps its single grid cell; each right row is expanded to the
    ``3^m`` cells around its own, so every close pair meets in exactly one cell
    and no deduplication of candidates is needed. Where the expanded side is too
    large to broadcast, :func:`split_cells` gives the cells. Repeated input rows collapse
    to one row per distinct ``(left_id, right_id, distance)``. With
    ``shared_bucket``, only pairs that share one of this model's buckets stay.
    """
    if left_id == right_id:
        raise ValueError("left and right id columns need distinct names")
    lhs = _prefixed(left, left_id, left_vec, left_keep, "l")
    rhs = _prefixed(right, right_id, right_vec, right_keep, "r")
    if radius <= 0:
        empty = lhs.join(rhs.withColumn("distance", F.lit(0.0)), F.lit(False), "inner")
        return _output(empty, left_id, right_id, left_keep, right_keep, keep_vectors)
    if _fits(right, right_bound, _row_bytes(dim, grid_dims) * 3 ** min(grid_dims, dim)):
        joined = _broadcast_cells(lhs, rhs, grid_model(dim, radius, grid_dims, seed)).withColumn("distance", euclidean("_l_vec", "_r_vec", dim))
    else:
        lhs, rhs, tasks = split_cells(lhs, rhs, grid_model(dim, radius, SPLIT_TO, seed))
        joined = lhs.repartition(tasks, "_key").join(rhs.repartition(tasks, "_key"), "_key")
        for k in range(QUICK_LOOKS):
            if f"_l{k}" in joined.columns:
                joined = joined.where(F.abs(F.col(f"_l{k}") - F.col(f"_r{k}")) < F.lit(radius * (1 + 1e-9)))
        # Without repeated ids no pair can come twice.
        distinct = distinct and (_repeats(left, left_id, tasks) or _repeats(right, right_id, tasks))
        # Written out per feature, the distance makes the join's code too long for the JVM to compile, and far slower.
        squares = F.zip_with("_l_vec", "_r_vec", lambda a, b: (a - b) * (a - b))
        joined = joined.withColumn("distance", F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x)))
    joined = joined.where(F.col("distance") < F.lit(float(radius)))
    if shared_bucket is not None:
        keys = shared_bucket.signature if shared_bucket.projections == 1 else shared_bucket.table_keys
        joined = joined.withColumns({"_l_keys": keys("_l_vec"), "_r_keys": keys("_r_vec")})
        joined = joined.where(_first_shared_table(F.col("_l_keys"), F.col("_r_keys"), shared_bucket.num_tables).isNotNull())
    out = _output(joined, left_id, right_id, left_keep, right_keep, keep_vectors)
    return out.dropDuplicates([left_id, right_id, "distance"]) if distinct else out


def pair_distances(corpus: DataFrame, point: Sequence[float], id_col: str, vec_col: str = "features") -> DataFrame:
    """``(id, distance)`` from every row to one fixed point."""
    return corpus.select(id_col, distance_to_point(vec_col, point).alias("distance"))


def exact_nearest(
    corpus: DataFrame, point: Sequence[float], k: int, id_col: str, vec_col: str = "features"
) -> DataFrame:
    """``(rank, id, distance)`` of the ``k`` rows nearest to ``point``, ties by id.

    ``orderBy`` next to ``limit`` plans as a per-partition top-k merged once.
    """
    top = pair_distances(corpus, point, id_col, vec_col).orderBy("distance", id_col).limit(k)
    rank = F.row_number().over(Window.orderBy("distance", id_col)).cast("int")
    return top.select(rank.alias("rank"), id_col, "distance")


def hashed_nearest(
    corpus: DataFrame,
    point: Sequence[float],
    point_hashes: Sequence[int],
    model: HashModel,
    k: int,
    id_col: str,
    vec_col: str = "features",
) -> DataFrame:
    """``(id, distance)``: the ``k`` nearest among rows sharing a bucket with the query.

    ``point_hashes`` are the query's buckets, one per table. The result can
    hold fewer than ``k`` rows and can miss the true nearest row.
    """
    sig = model.signature(vec_col)
    shared = [sig.getItem(t) == F.lit(int(h)) for t, h in enumerate(point_hashes)]
    cond = shared[0]
    for c in shared[1:]:
        cond = cond | c
    cands = corpus.where(cond)
    return pair_distances(cands, point, id_col, vec_col).orderBy("distance", id_col).limit(k)


def hashed_nearest_many(
    corpus: DataFrame,
    queries: DataFrame,
    model: HashModel,
    k: int,
    id_col: str,
    query_id: str,
    vec_col: str = "features",
    query_vec: str = "features",
) -> DataFrame:
    """``(query_id, rank, id, distance)``: per query the ``k`` nearest bucket-sharing rows.

    A sixteenth of the rows, chosen by a hash of the id, is ranked first. Its
    ``k``-th distance bounds the true one from above. Features with few values,
    such as categories and flags, then tell which combinations of them can lie
    within a query's bound at all; rows meet only the queries that their
    combination can reach. If there are too many queries to broadcast these,
    both sides meet in their buckets instead. The rank filter plans as a partial
    group limit, so at most ``k`` rows per query and task are exchanged.
    """
    order = Window.partitionBy(query_id).orderBy("distance", id_col)
    work_root(corpus.sparkSession)
    lhs = _prefixed(corpus, id_col, vec_col, (), "l")
    rhs = _prefixed(queries, query_id, query_vec, (), "r").withColumn("_reach", F.lit(float("inf")))
    sample = lhs.where(F.pmod(F.xxhash64("_l_id"), F.lit(SAMPLE_STEP)) == 0).checkpoint()
    coarse = few_valued(sample, "_l_vec", model.dim)

    def nearest(rows: DataFrame, queries: DataFrame) -> DataFrame:
        pairs = reachable_pairs(rows, queries, model, coarse).withColumn("distance", euclidean("_l_vec", "_r_vec", model.dim))
        pairs = pairs.where(F.col("distance") <= F.col("_reach"))
        shared = _first_shared_table(model.signature("_l_vec"), model.signature("_r_vec"), model.num_tables)
        pairs = pairs.where(shared.isNotNull())
        pairs = pairs.select(F.col("_r_id").alias(query_id), F.col("_l_id").alias(id_col), "distance")
        return pairs.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)

    reach = nearest(sample, rhs).where(F.col("rank") == k).select(F.col(query_id).alias("_r_id"), F.col("distance").alias("_known"))
    bounded = rhs.join(reach, "_r_id", "left").withColumn("_reach", F.coalesce("_known", "_reach")).drop("_known").checkpoint()
    return nearest(lhs, bounded).select(query_id, "rank", id_col, "distance")


def few_valued(sample: DataFrame, vec: str, dim: int) -> list[int]:
    """Positions with the fewest values in a sample, as long as these combine in at most :data:`COMBINATIONS` ways."""
    counts = sample.agg(*[F.approx_count_distinct(F.col(vec)[i]).alias(str(i)) for i in range(dim)]).first()
    chosen, ways = [], 1
    for n, i in sorted((n, i) for i, n in enumerate(counts)):
        ways *= max(n, 1)
        if ways > COMBINATIONS:
            break
        chosen.append(i)
    return sorted(chosen)


def reachable_pairs(rows: DataFrame, queries: DataFrame, model: HashModel, coarse: list[int]) -> DataFrame:
    """Rows with the queries whose ``_reach`` covers what already lies between them in the ``coarse`` positions."""
    part = lambda vec: F.array(*[F.col(vec)[i] for i in coarse]).cast("array<double>")
    rows = rows.withColumn("_part", part("_l_vec"))
    combinations = rows.select("_part").distinct()
    apart = F.aggregate(F.zip_with("_part", part("_r_vec"), lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda total, x: total + x)
    # A little is added, since the squares are summed in another order than in the distance.
    reached = combinations.join(queries, F.sqrt(apart) <= F.col("_reach") * (1 + 1e-9)).checkpoint()
    if small_enough(reached, _row_bytes(model.dim, len(coarse))):
        return rows.join(F.broadcast(reached), "_part")
    keyed = lambda side, keys: side.withColumn(f"{keys}s", model.signature("_l_vec" if keys == "_l_key" else "_r_vec")).select("*", F.posexplode(f"{keys}s").alias("_t", "_key"))
    joined = keyed(rows.drop("_part"), "_l_key").join(keyed(queries, "_r_key"), ["_t", "_key"])
    return joined.where(_first_shared_table(F.col("_l_keys"), F.col("_r_keys"), model.num_tables) == F.col("_t"))


def nearest_of_few(rows: DataFrame, points: DataFrame, dim: int, names: Sequence[str], vec_col: str = "features") -> DataFrame:
    """Add ``nearest``, the ``(distance, *names)`` of the closest of some points, whatever its distance; NULL without points.

    Distances equal to 9 decimals are a tie, which goes to the smallest names.
    Points are packed a thousand to a row and compared inside each row, so no
    pairs are made. With more packs, every row appears once per pack.
    """
    pack = F.struct(F.col(vec_col).alias("vector"), *names)
    packs = points.withColumn("_pack", F.floor(F.monotonically_increasing_id() % 2**33 / 1000)).groupBy("_pack", F.spark_partition_id())
    packs = packs.agg(F.collect_list(pack).alias("_points")).select("_points")
    work_root(rows.sparkSession)
    packs = maybe_broadcast(packs.checkpoint(), 1000 * _row_bytes(dim, len(names)))
    squares = lambda p: F.zip_with(vec_col, p["vector"], lambda a, b: (a - b) * (a - b))
    distance = lambda p: F.sqrt(F.aggregate(squares(p), F.lit(0.0), lambda total, x: total + x))
    scored = F.transform("_points", lambda p: F.struct(distance(p).alias("distance"), *[p[n].alias(n) for n in names]))
    ranked = F.transform(scored, lambda s: F.struct(F.round(s["distance"], 9).alias("_near"), *[s[n].alias(n) for n in names], s["distance"].alias("distance")))
    return rows.join(packs, F.lit(True), "left").withColumn("nearest", F.array_min(ranked)).drop("_points")
