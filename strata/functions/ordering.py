"""Ordering keys that aggregate: pick a row per group with ``min`` instead of a window.

``min(struct(...))`` is a combinable aggregate, so Spark reduces every group inside each
map task before the shuffle. A key that holds a third of all rows then ships one
partial winner per task instead of all its rows, which a ``row_number`` window cannot do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last_fields(order_by: Sequence[str], prefix: str = "_k") -> list[Column]:
    """Struct fields that sort ascending with NULLs last, one (is-null, value) pair each.

    Struct comparison puts NULL fields first; preceding each value with its NULL test
    (false sorts before true) moves NULLs behind every value. Strings compare by code
    point and NaN sorts above every number, as Spark orders them.
    """
    fields: list[Column] = []
    for i, name in enumerate(order_by):
        fields.append(F.col(name).isNull().alias(f"{prefix}{i}_null"))
        fields.append(F.col(name).alias(f"{prefix}{i}"))
    return fields
