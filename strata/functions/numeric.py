"""Numeric expressions for shares and thresholds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_share(part: Column | str, whole: Column | str, scale: int = 2) -> Column:
    """``(part / whole) * 100`` in double precision, division first, rounded half up.

    Spark's ``round`` on a double rounds the value's shortest decimal text half up, so
    ``23 / 4000 * 100`` gives 0.58. Dividing first matters: ``23 / 160 * 100`` rounds to
    14.37 while ``100 * 23 / 160`` would give 14.38. A zero whole gives NULL.
    """
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    ratio = F.try_divide(p.cast("double"), w.cast("double"))
    return F.round(ratio * F.lit(100.0), scale)
