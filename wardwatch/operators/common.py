"""Join and sizing helpers shared by the operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (Spark plans ``<=>`` as a hash key)."""
    renamed = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"_rk_{k}"]) for k in keys])
    return left.join(renamed, cond, how).drop(*[f"_rk_{k}" for k in keys])


def small_side(df: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """Mark a dimension for broadcast only after checking that it is within ``max_rows``.

    Larger inputs are returned unmarked, so the planner falls back to a
    shuffled join instead of shipping an unbounded table to every executor.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
