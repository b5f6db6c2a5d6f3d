"""Keyed dedupe: keep the last (or first) arrival of every key.

Implemented as a grouped ``max``/``min`` over a struct whose leading fields are
the ordering columns. The aggregate is computed partially before the shuffle
(map-side combine), so a key that is re-sent many times never moves more than
one row per input partition, and no group is ever collected into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: list[str], order: list[str], agg: str) -> DataFrame:
    columns = df.columns
    rest = [c for c in columns if c not in keys and c not in order]
    packed = f"{agg}(struct({', '.join(order + rest)})) AS _row"
    picked = df.groupBy(*keys).agg(F.expr(packed))
    return picked.selectExpr(*[c if c in keys else f"_row.{c}" for c in columns])


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the one with the largest ``order`` tuple (last write wins)."""
    return _pick(df, keys, order, "max")


def earliest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the one with the smallest ``order`` tuple (first write wins)."""
    return _pick(df, keys, order, "min")


def one_per_id(df: DataFrame, id_column: str = "msg_id") -> DataFrame:
    """Collapse repeated deliveries of one message (identical rows, same id)."""
    return df.dropDuplicates([id_column])
