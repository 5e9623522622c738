"""Star-schema modelling: dimensions, banded lookups, facts, integrity and star joins.

Dimensions keep natural keys and no history. Keys with a known small domain (a
conformed category list, a small integer range) are flagged ``bounded`` by the caller;
only those are broadcast, everything else is left to Spark's planner.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.bands import band
from strata.operators.audit import run_time
from strata.operators.cleanse import dedupe


def dimension(
    df: DataFrame, keys: Sequence[str], attributes: Sequence[str] = (), keys_unique: bool = False
) -> DataFrame:
    """One row per key with its attributes.

    Without attributes this is the set of keys that occur. With attributes the first
    row by attribute order wins, unless ``keys_unique`` says the input is already unique
    on the keys (for example a gated silver table), which saves a shuffle.
    """
    projected = df.select(*keys, *attributes)
    if not attributes:
        return projected.distinct()
    if keys_unique:
        return projected
    return dedupe(projected, keys, attributes)


def banded_dimension(
    df: DataFrame, column: str, upper_bounds: Sequence[float], labels: Sequence[str], output: str
) -> DataFrame:
    """Lookup from every observed value of ``column`` to its band (one row per value)."""
    return df.select(column).distinct().withColumn(output, band(column, upper_bounds, labels))


def fact(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    at: datetime | None = None,
    time_column: str = "execution_ts",
) -> DataFrame:
    """Fact rows: dimension keys and measures plus the run time. A projection only."""
    return df.select(*keys, *measures).withColumn(time_column, run_time(at))


@dataclass(frozen=True)
class DimensionRef:
    """A dimension as seen from a fact: its table, the shared key and its size class."""

    name: str
    table: DataFrame
    key: str
    bounded: bool = False


def _side(ref: DimensionRef, columns: Sequence[str]) -> DataFrame:
    side = ref.table.select(ref.key, *columns)
    return F.broadcast(side) if ref.bounded else side


def integrity_report(fact_table: DataFrame, dimensions: Sequence[DimensionRef]) -> DataFrame:
    """One row per dimension: fact rows whose key has no dimension row, and dimension
    keys that occur more than once; ``passed`` when both are zero."""
    rows = []
    for ref in dimensions:
        keys = ref.table.select(ref.key).distinct()
        keys = F.broadcast(keys) if ref.bounded else keys
        orphans = fact_table.select(ref.key).join(keys, ref.key, "left_anti").agg(F.count(F.lit(1)))
        duplicates = (
            ref.table.groupBy(ref.key)
            .agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1)
            .agg(F.count(F.lit(1)).alias("duplicate_keys"))
        )
        rows.append(
            duplicates.select(
                F.lit(ref.name).alias("dimension"),
                orphans.scalar().alias("orphan_fact_rows"),
                F.col("duplicate_keys"),
            )
        )
    report = rows[0]
    for r in rows[1:]:
        report = report.unionByName(r)
    return report.withColumn("passed", (F.col("orphan_fact_rows") == 0) & (F.col("duplicate_keys") == 0))


def star_join(fact_table: DataFrame, lookups: Sequence[tuple[DimensionRef, Sequence[str]]]) -> DataFrame:
    """Attach dimension attributes to every fact row (left joins: no fact row is lost).

    Bounded dimensions are broadcast; large ones (an entity dimension as big as the
    fact) go through Spark's sort-merge join on the shared key.
    """
    out = fact_table
    for ref, columns in lookups:
        out = out.join(_side(ref, columns), ref.key, "left")
    return out
