"""Vector arithmetic on ``array<double>`` columns.

Vectors are short (one element per feature), so the arithmetic is unrolled
into plain expressions rather than higher-order lambdas: unrolled expressions
stay inside whole-stage code generation. Each expression is built as one SQL
string, so building it costs a single call into the JVM however many
elements it spans. Constants are written as exact double literals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_literal(x: float) -> str:
    """SQL text of a double constant that parses back to exactly ``x``."""
    return f"({float(x)!r}D)"


def _ref(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _squares(a: str, b_items: Sequence[str], dim: int) -> str:
    terms = [f"(({_ref(a)}[{i}] - {b_items[i]}) * ({_ref(a)}[{i}] - {b_items[i]}))" for i in range(dim)]
    return " + ".join(terms)


def squared_distance_sql(a: str, b: str, dim: int) -> str:
    """SQL of the sum of squared element differences of two array columns."""
    return _squares(a, [f"{_ref(b)}[{i}]" for i in range(dim)], dim)


def euclidean(a: str, b: str, dim: int) -> Column:
    """Exact Euclidean distance between array columns ``a`` and ``b`` of length ``dim``."""
    return F.expr(f"SQRT({squared_distance_sql(a, b, dim)})")


def distance_to_point(vec: str, point: Sequence[float]) -> Column:
    """Euclidean distance from every row's vector to one fixed point."""
    items = [double_literal(p) for p in point]
    return F.expr(f"SQRT({_squares(vec, items, len(items))})")


def dot_sql(vec: str, direction: Sequence[float]) -> str:
    """SQL of the dot product with a fixed direction, summed left to right."""
    return " + ".join(f"({_ref(vec)}[{i}] * {double_literal(r)})" for i, r in enumerate(direction))


def bucket_sql(vec: str, direction: Sequence[float], width: float) -> str:
    """SQL of ``floor(vec . direction / width)`` as bigint."""
    return f"CAST(FLOOR(({dot_sql(vec, direction)}) / {double_literal(width)}) AS BIGINT)"


def bucket(vec: str, direction: Sequence[float], width: float) -> Column:
    """One random-projection bucket: ``floor(vec . direction / width)`` as bigint."""
    return F.expr(bucket_sql(vec, direction, width))
