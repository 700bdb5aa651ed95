"""Keeping one current row per key.

``keep_max_per_key`` uses an aggregate of ``max(struct(...))`` instead of a
window ``row_number``: the aggregate combines map-side, so a key that holds a
large share of all rows is reduced inside every input partition before the
shuffle and never has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_max_per_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """One row per ``keys``: the row with the largest ``order_by`` values, compared in
    order.  Rows still tied are broken by the remaining columns, so the choice is
    deterministic whatever the partitioning.  Column order is preserved.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    best = F.max(F.struct(*[F.col(c) for c in order_by + rest])).alias("_best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c)
                           for c in df.columns])
