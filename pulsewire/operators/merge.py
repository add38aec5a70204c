"""Keyed merges that give the same table whatever the order of the updates.

The table keeps, per key, the row that is greatest under a fixed total order;
a keyed maximum is associative, commutative and idempotent, so merging
updates in any grouping, or merging one again, changes nothing. It runs as a
hash aggregate on the key (partial aggregation before the shuffle), not a sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_latest(current: DataFrame | None, updates: DataFrame, keys: Sequence[str],
                 order: Sequence[str]) -> DataFrame:
    """Union ``current`` and ``updates`` and keep the greatest row per key under ``order``."""
    rows = updates if current is None else current.unionByName(updates)
    others = [c for c in rows.columns if c not in keys]
    best = F.max_by(F.struct(*others), F.struct(*order)).alias("_best")
    return rows.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in others])
