"""Building blocks of the reference SQL that states what the queries return.

The reference statements run in DuckDB over the input tables registered as
views (``moments``, ``moment_scores``, ``reference_points``). They compute
the same results by brute force: vocabularies, statistics and prototypes are
computed in SQL, and distances are compared for every pair. Tests run them
next to the Spark jobs and compare the outputs.

Arithmetic follows the Spark expressions term by term (same operand order),
and double constants are written in exponent form so DuckDB types them as
DOUBLE. Lists are 1-based in DuckDB.
"""

from __future__ import annotations

from collections.abc import Sequence

from lookalike.sources.records import CATEGORICAL, FEATURES, NUMERIC

FLOAT_COLUMNS = ("amt_ok", "amt_failed", "amt_total", "duration_min")
DECIMAL_PATTERN = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def is_nan(expr: str) -> str:
    """NaN test that does not trust Parquet statistics (which leave NaN out)."""
    return f"(CAST({expr} AS VARCHAR) IN ('nan', '-nan'))"


def dbl(x: float) -> str:
    """A DuckDB DOUBLE literal equal to ``x``."""
    return f"CAST({float(x)!r} AS DOUBLE)" if x != x or x in (float("inf"), float("-inf")) else f"{float(x):.17e}"


def _calendar(ts: str) -> str:
    day = f"(DATE '1970-01-01' + CAST(epoch_us({ts}) // 86400000000 AS INTEGER))"
    return (
        f"CAST((epoch_us({ts}) % 86400000000) // 3600000000 AS INTEGER) AS start_hour, "
        f"CAST(day({day}) AS INTEGER) AS start_day, "
        f"CAST(month({day}) AS INTEGER) AS start_month, "
        f"CAST(year({day}) AS INTEGER) AS start_year"
    )


def _record_select(id_col: str, table: str, extra: str = "") -> str:
    base = ", ".join(["product", "device", "status", "n_trx", "n_retry", "n_failed", "amt_ok", "amt_failed", "amt_total"])
    tail = "duration_min, abandoned, n_ok, opportunity"
    return f"SELECT {id_col}, {base}, {_calendar('started_at')}, {tail}{extra} FROM {table}"


RECORDS = f"records AS ({_record_select('moment_id', 'moments', ', loaded_at')})"
POINTS = f"points AS ({_record_select('point_id', 'reference_points')})"

CURRENT = """current AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY moment_id ORDER BY scored_at DESC) AS _rn FROM moment_scores)
  WHERE _rn = 1)"""

ANOMALIES = """anomalies AS (
  SELECT r.* EXCLUDE (loaded_at), c.cluster_id FROM records r JOIN current c USING (moment_id) WHERE c.is_anomaly = 1)"""

NORMAL_IDS = "normal_ids AS (SELECT moment_id FROM current WHERE is_anomaly = 0)"

VOCAB = """vocab AS (
  SELECT column_name, label,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, label) - 1 AS INTEGER) AS idx,
         n_rows
  FROM (SELECT column_name, label, count(*) AS n_rows FROM (
          SELECT 'product' AS column_name, product AS label FROM records
          UNION ALL SELECT 'device', device FROM records
          UNION ALL SELECT 'status', status FROM records) u
        WHERE label IS NOT NULL GROUP BY column_name, label))"""


def valid_numbers(alias: str) -> str:
    """Test that no numeric feature is NULL or NaN."""
    conds = [f"{alias}.{c} IS NOT NULL" for c in NUMERIC]
    conds += [f"NOT {is_nan(f'{alias}.{c}')}" for c in FLOAT_COLUMNS]
    return " AND ".join(conds)


def _vocab_joins(alias: str, kind: str = "JOIN") -> str:
    return " ".join(
        f"{kind} vocab v_{c} ON v_{c}.column_name = '{c}' AND v_{c}.label = {alias}.{c}" for c in CATEGORICAL
    )


def _raw_list(alias: str) -> str:
    items = [f"CAST(v_{c}.idx AS DOUBLE)" for c in CATEGORICAL]
    items += [f"CAST({alias}.{c} AS DOUBLE)" for c in NUMERIC]
    return "[" + ", ".join(items) + "]"


def raw_cte(name: str, source: str, id_col: str, keep: Sequence[str] = ()) -> str:
    """``name(id, raw, *keep)``: unstandardised vectors of the encodable rows of ``source``."""
    extra = "".join(f", s.{k}" for k in keep)
    return (
        f"{name} AS (SELECT s.{id_col}, {_raw_list('s')} AS raw{extra} FROM {source} s "
        f"{_vocab_joins('s')} WHERE {valid_numbers('s')})"
    )


def stats_cte(raw: str = "raw_records") -> str:
    """One row of ``mean<i>``, ``std<i>``, ``const<i>`` per feature position."""
    cols = []
    for i in range(len(FEATURES)):
        x = f"raw[{i + 1}]"
        cols += [f"avg({x}) AS mean{i}", f"stddev_samp({x}) AS std{i}", f"(min({x}) = max({x})) AS const{i}"]
    return f"stats AS (SELECT {', '.join(cols)} FROM {raw})"


def standardised(raw: str = "raw") -> str:
    """SQL list of the standardised features of column ``raw`` (needs ``stats``)."""
    items = [
        f"CASE WHEN const{i} THEN 0.0e0 ELSE ({raw}[{i + 1}] - mean{i}) / std{i} END" for i in range(len(FEATURES))
    ]
    return "[" + ", ".join(items) + "]"


def encoded_cte(name: str, raw: str, id_col: str, keep: Sequence[str] = ()) -> str:
    extra = "".join(f", {k}" for k in keep)
    return f"{name} AS (SELECT {id_col}, {standardised('raw')} AS features{extra} FROM {raw} CROSS JOIN stats)"


def distance(a: str, b: str, dim: int = len(FEATURES)) -> str:
    """SQL Euclidean distance of two list columns, squares added left to right."""
    terms = [f"(({a}[{i + 1}] - {b}[{i + 1}]) * ({a}[{i + 1}] - {b}[{i + 1}]))" for i in range(dim)]
    return f"sqrt({' + '.join(terms)})"


def distance_to(a: str, point: Sequence[float]) -> str:
    terms = [f"(({a}[{i + 1}] - {dbl(p)}) * ({a}[{i + 1}] - {dbl(p)}))" for i, p in enumerate(point)]
    return f"sqrt({' + '.join(terms)})"


def dot(vec: str, direction: Sequence[float]) -> str:
    return "(" + " + ".join(f"({vec}[{i + 1}] * {dbl(r)})" for i, r in enumerate(direction)) + ")"


def bucket(vec: str, direction: Sequence[float], width: float) -> str:
    return f"CAST(floor({dot(vec, direction)} / {dbl(width)}) AS BIGINT)"


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


# Feature encoding of all session rows, shared by most statements.
ENCODING_CTES = (
    RECORDS,
    VOCAB,
    raw_cte("raw_records", "records", "moment_id"),
    stats_cte("raw_records"),
    encoded_cte("encoded", "raw_records", "moment_id"),
)

MEDIANS = "medians AS (SELECT cluster_id, " + ", ".join(
    f"quantile_disc({c}, 0.5) AS {c}" for c in NUMERIC
) + " FROM anomalies GROUP BY cluster_id)"

MODES = """tuple_counts AS (
  SELECT cluster_id, product, device, status, count(*) AS n_rows FROM anomalies GROUP BY cluster_id, product, device, status),
modes AS (
  SELECT * EXCLUDE (_rk) FROM (
    SELECT *, rank() OVER (PARTITION BY cluster_id ORDER BY n_rows DESC) AS _rk FROM tuple_counts) WHERE _rk = 1)"""

PROTOTYPES = (
    "prototypes AS (SELECT m.cluster_id, CAST(row_number() OVER (PARTITION BY m.cluster_id "
    "ORDER BY m.product NULLS FIRST, m.device NULLS FIRST, m.status NULLS FIRST) AS INTEGER) AS prototype_no, "
    "m.product, m.device, m.status, " + ", ".join(f"d.{c}" for c in NUMERIC) +
    " FROM modes m JOIN medians d ON m.cluster_id = d.cluster_id)"
)

PROTOTYPE_CTES = (CURRENT, ANOMALIES, MODES, MEDIANS, PROTOTYPES)

ENCODED_PROTOTYPES = (
    raw_cte("raw_prototypes", "prototypes", "cluster_id", keep=("prototype_no",)),
    encoded_cte("encoded_prototypes", "raw_prototypes", "cluster_id", keep=("prototype_no",)),
)


def exact_pairs_cte(radius: float, encoded: str = "encoded", extra: Sequence[str] = ()) -> str:
    """``exact_pairs``: normal encoded rows strictly within ``radius`` of a prototype."""
    d = distance("e.features", "p.features")
    cols = "".join(f", e.{c}" for c in extra)
    return (
        f"exact_pairs AS (SELECT DISTINCT e.moment_id, p.cluster_id, p.prototype_no, {d} AS distance{cols} "
        f"FROM {encoded} e JOIN normal_ids n USING (moment_id) CROSS JOIN encoded_prototypes p "
        f"WHERE {d} < {dbl(radius)})"
    )


def shares_bucket(a: str, b: str, directions: Sequence[Sequence[float]], width: float) -> str:
    """SQL test that two list columns fall in the same bucket of at least one table."""
    return "(" + " OR ".join(f"{bucket(a, d, width)} = {bucket(b, d, width)}" for d in directions) + ")"


def hashed_pairs_cte(
    radius: float, directions: Sequence[Sequence[float]], width: float, encoded: str = "encoded", extra: Sequence[str] = ()
) -> str:
    """``hashed_pairs``: normal rows within ``radius`` of a prototype that share a bucket with it."""
    d = distance("e.features", "p.features")
    cols = "".join(f", e.{c}" for c in extra)
    return (
        f"hashed_pairs AS (SELECT DISTINCT e.moment_id, p.cluster_id, p.prototype_no, {d} AS distance{cols} "
        f"FROM {encoded} e JOIN normal_ids n USING (moment_id) CROSS JOIN encoded_prototypes p "
        f"WHERE {shares_bucket('e.features', 'p.features', directions, width)} AND {d} < {dbl(radius)})"
    )

