"""Comparison tables: matched pairs widened with both records' features.

Each pair carries the features of the record delivery it was computed from
(passed through the search as payload), so a session delivered several times
with different values reports the delivery that produced the distance. The
prototype side is joined on ``(cluster_id, prototype_no)``; prototypes are few
and are broadcast after a size check, and tied prototypes never multiply rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookalike.operators.sizing import maybe_broadcast

PAIR_KEY = ("moment_id", "cluster_id", "prototype_no", "distance")


def suffix_columns(df: DataFrame, columns: Sequence[str], suffix: str = "_b") -> DataFrame:
    """Rename ``columns`` to ``<name><suffix>`` in one projection."""
    return df.withColumnsRenamed({c: f"{c}{suffix}" for c in columns})


def attach_prototype(pairs: DataFrame, prototypes: DataFrame, features: Sequence[str]) -> DataFrame:
    """Pairs plus the prototype's features named ``<feature>_b``."""
    proto = suffix_columns(prototypes.select("cluster_id", "prototype_no", *features), features)
    proto = maybe_broadcast(proto, row_bytes=512)
    return pairs.join(proto, ["cluster_id", "prototype_no"], "inner").select(
        *PAIR_KEY, *[f"{c}_b" for c in features]
    )


def attach_record(pairs: DataFrame, features: Sequence[str]) -> DataFrame:
    """Pairs with the matched record's own features (carried through the match)."""
    return pairs.select(*PAIR_KEY, *features)


def comparison_report(pairs: DataFrame, prototypes: DataFrame, features: Sequence[str]) -> DataFrame:
    """One wide row per pair: key, prototype features ``_b``, record features."""
    proto = suffix_columns(prototypes.select("cluster_id", "prototype_no", *features), features)
    proto = maybe_broadcast(proto, row_bytes=512)
    return pairs.join(proto, ["cluster_id", "prototype_no"], "inner").select(
        *PAIR_KEY, *[f"{c}_b" for c in features], *features
    )
