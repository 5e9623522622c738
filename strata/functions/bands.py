"""Banding a numeric column into labelled ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def band(c: Column | str, upper_bounds: Sequence[float], labels: Sequence[str]) -> Column:
    """Label each value by the first exclusive upper bound it falls below.

    ``labels`` has one more entry than ``upper_bounds``; the last label takes every
    other value, NULL included (the chained ``when`` falls through to ``otherwise``).
    """
    if len(labels) != len(upper_bounds) + 1:
        raise ValueError("band needs exactly one more label than upper bounds")
    if list(upper_bounds) != sorted(upper_bounds):
        raise ValueError("band upper bounds must ascend")
    value = F.col(c) if isinstance(c, str) else c
    expr = None
    for bound, label in zip(upper_bounds, labels):
        expr = F.when(value < bound, label) if expr is None else expr.when(value < bound, label)
    return expr.otherwise(labels[-1]) if expr is not None else F.lit(labels[-1])
