"""Parsing of cluster-membership probability text such as ``[0.12, 0.7, 0.18]``.

The anomaly model writes its membership vector as text. Item ``i`` is the
probability of cluster ``i``. Parsing never fails: a malformed item becomes
NULL so that downstream scores can propagate it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with optional sign and exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def parse_item(item: Column) -> Column:
    """One trimmed text item -> double: a decimal number, 'NaN', or NULL."""
    return (
        F.when(item.rlike(DECIMAL_PATTERN), item.cast("double"))
        .when(item == F.lit("NaN"), F.lit(float("nan")))
        .otherwise(F.lit(None).cast("double"))
    )


def parse_probabilities(text: Column) -> Column:
    """Probability text -> ``array<double>``.

    Brackets are removed, the rest is split on commas and every item trimmed.
    NULL text gives a NULL array; text without commas gives one item.
    """
    stripped = F.regexp_replace(text, r"[\[\]]", "")
    items = F.split(stripped, ",", -1)
    return F.when(text.isNull(), F.lit(None).cast("array<double>")).otherwise(
        F.transform(items, lambda x: parse_item(F.trim(x)))
    )
