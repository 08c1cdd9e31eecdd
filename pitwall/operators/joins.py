"""Join helpers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on equal ``keys`` where NULL equals NULL; each key appears once, from ``left``.

    For joining totals back to the rows they were computed from, which must
    not lose rows whose key is NULL.
    """
    right = right.withColumnsRenamed({k: f"__right_{k}" for k in keys})
    same = reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[f"__right_{k}"]) for k in keys])
    return left.join(right, same, how).drop(*[f"__right_{k}" for k in keys])
