"""Wall-clock times without a zone that mean UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_instant(c: Column | str) -> Column:
    """The instant that a time without zone names in UTC, whatever the session's zone."""
    c = F.col(c) if isinstance(c, str) else c
    return F.concat(c.cast("string"), F.lit("Z")).cast("timestamp")
