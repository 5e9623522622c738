"""Turning dated rows into versions with gapless time spans.

A key may hold a large share of all rows. So rows are compared with their neighbours within
a month of their key, and only one row for each key and month is compared across months.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _month(time: str) -> Column:
    return F.trunc(F.col(time).cast("date"), "month")


def versions(df: DataFrame, key: str, time: str, values: Sequence[str]) -> DataFrame:
    """The rows at which ``values`` change, with the time at which the next version of the
    key begins as ``valid_to`` (NULL for the last) and ``time`` as ``valid_from``.

    ``df`` has one row for each ``key`` and ``time``; rows that lack either are left out. NULL
    equals NULL and NaN equals NaN; values that return later begin a new version.
    """
    rows = df.select(key, time, F.struct(*values).alias("_held"), _month(time).alias("_month"))
    in_month = Window.partitionBy(key, "_month").orderBy(time)
    rows = rows.where(F.col(key).isNotNull() & F.col(time).isNotNull()).withColumn("_before", F.lag("_held").over(in_month))
    # What stays of a month is its first row and those that differ from the row before.
    rows = rows.where(~F.col("_held").eqNullSafe(F.col("_before"))).withColumn("_next", F.lead(time).over(in_month))

    months = rows.groupBy(key, "_month").agg(
        F.min(time).alias("_begun"),
        F.min("_next").alias("_changed"),
        F.min_by("_held", time).alias("_first"),
        F.max_by("_held", F.when(F.col("_before").isNotNull(), F.col(time))).alias("_last"),  # NULL if only one row stays
    )
    newest_first = Window.partitionBy(key).orderBy(F.desc("_month"))
    held_before = F.coalesce(F.lead("_last").over(newest_first), F.lead("_first").over(newest_first))
    months = months.withColumn("_goes_on", F.col("_first").eqNullSafe(held_before))
    begins = F.when(F.col("_goes_on"), F.col("_changed")).otherwise(F.col("_begun"))
    later = F.last(begins, ignorenulls=True).over(newest_first.rowsBetween(Window.unboundedPreceding, -1))
    months = months.select(key, "_month", "_goes_on", later.alias("_later")).where("_goes_on OR _later IS NOT NULL")

    # A month's first row begins no version if the month before ended with its values.
    begun = rows.join(months, [key, "_month"], "left").where("_before IS NOT NULL OR _goes_on IS NOT TRUE")
    return begun.select(key, "_held.*", F.col(time).alias("valid_from"), F.coalesce("_next", "_later").alias("valid_to"))


def in_force_at(df: DataFrame, key: str, time: str, spans: DataFrame, values: Sequence[str]) -> DataFrame:
    """Add ``in_force`` to rows: a struct of ``values`` of the key's span that is open at ``time``,
    NULL before its first one. Rows that lack key or time are left out.

    ``spans`` come from ``versions``. Rows and spans are put in one order and never paired, so a
    key with many of both costs no more than their sum.
    """
    asks = df.where(F.col(key).isNotNull() & F.col(time).isNotNull())
    asks = asks.select(F.col(key).alias("_key"), _month(time).alias("_month"), F.col(time).alias("_time"), F.struct(*df.columns).alias("_row"))
    held = F.struct(*values).alias("_held")
    begins = spans.select(F.col(key).alias("_key"), _month("valid_from").alias("_month"), F.col("valid_from").alias("_time"), held)

    # What is held when a month with rows begins: of each earlier month only the span that outlasts it can be.
    lasts = F.col("valid_to").isNull() | (_month("valid_to") > _month("valid_from"))
    lasting = spans.where(lasts).select(F.col(key).alias("_key"), _month("valid_from").alias("_month"), held)
    months = lasting.unionByName(asks.select("_key", "_month").distinct(), allowMissingColumns=True)
    earlier = Window.partitionBy("_key").orderBy("_month", F.col("_held").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    opening = months.withColumn("_open", F.last("_held", ignorenulls=True).over(earlier)).where("_held IS NULL AND _open IS NOT NULL")
    opening = opening.select("_key", "_month", F.col("_open").alias("_held"))

    # It has no time and so comes first in its month. A span that begins at a row's own time is open then.
    rows = begins.unionByName(opening, allowMissingColumns=True).unionByName(asks, allowMissingColumns=True)
    so_far = Window.partitionBy("_key", "_month").orderBy("_time", F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("in_force", F.last("_held", ignorenulls=True).over(so_far)).where("_row IS NOT NULL").select("_row.*", "in_force")


def in_force_by_month(spans: DataFrame, counted: Column, means: Sequence[str]) -> DataFrame:
    """For each month from the first ``valid_from`` to the last: how many spans that meet
    ``counted`` are open at its end (``open``), and the mean of each of ``means`` over them.

    A span adds its values in the month in which it begins and takes them away in the one in
    which it ends, so each is read once, however long it lasts. Sums are exact decimals.
    """
    month = {name: F.trunc(F.col(name).cast("date"), "month") for name in ("valid_from", "valid_to")}
    moves = F.array(
        F.struct(month["valid_from"].alias("month"), F.lit(1).alias("sign")),
        F.struct(month["valid_to"].alias("month"), F.lit(-1).alias("sign")),
    )
    weight = F.when(counted, F.col("sign")).otherwise(0)
    sums = [F.sum(weight * F.coalesce(F.col(c).cast("decimal(20,6)"), F.lit(0))).alias(f"_{c}") for c in means]
    moved = spans.select(*spans.columns, F.inline(moves)).where("month IS NOT NULL")
    moved = moved.groupBy("month").agg(F.sum(weight).alias("_open"), *sums)
    ends = spans.agg(F.min(month["valid_from"]).alias("first"), F.max(month["valid_from"]).alias("last")).where("first IS NOT NULL")
    calendar = ends.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    so_far = Window.orderBy("month")  # one row for each month
    running = [F.sum(F.coalesce(name, F.lit(0))).over(so_far).alias(name) for name in ("_open", *(f"_{c}" for c in means))]
    totals = calendar.join(moved, "month", "left").select("month", *running)
    shares = [F.when(F.col("_open") > 0, F.col(f"_{c}").cast("double") / F.col("_open")).alias(f"avg_{c}") for c in means]
    return totals.select("month", F.col("_open").cast("bigint").alias("open"), *shares)
