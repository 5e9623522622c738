"""Marts: wide, one-row-per-category tables for BI.

``overview`` computes a mart in one grouped aggregation of the trusted rows; ``assemble``
builds the same shape by left-joining separately published parts. Both give equal rows
on the same input.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.numeric import percent_share

from strata.operators.analytics import (
    mean_of,
    row_count,
    centred,
    low_data_flag,
    sample_deviation,
    stable_flag,
)


def flag_dominant(
    df: DataFrame, share: str = "coverage_percentage", minimum: float = 40.0, flag: str = "dominant_category_flag"
) -> DataFrame:
    """Mark categories whose (already rounded) share is at least ``minimum``."""
    return df.withColumn(flag, F.col(share) >= F.lit(minimum))


def assemble(base: DataFrame, parts: Sequence[DataFrame], on: Sequence[str] | str) -> DataFrame:
    """Left-join each part to the base on the category key; missing matches give NULLs."""
    return reduce(lambda acc, part: acc.join(part, on, "left"), parts, base)


def overview(
    df: DataFrame,
    by: Sequence[str],
    count_name: str,
    means: Mapping[str, str],
    stability_measure: str | None = None,
    low_data_minimum: int = 30,
    stable_below: float = 0.5,
    dominant_minimum: float = 40.0,
    share_scale: int = 2,
    weight: str | None = None,
) -> DataFrame:
    """Per category: count, means, low-data flag, optional stability flag, share of all
    rows, dense rank by count and dominance flag, from a single grouped aggregation.
    ``weight`` lets a pre-aggregated histogram stand in for the rows.

    A mart has one row per category, so the total and the dense rank are windows over
    the aggregated profile (one small partition): the input is scanned once and no
    subquery or join re-derives the profile.

    Columns: by..., count_name, means..., low_data_flag, [stable_result_flag],
    coverage_percentage, rank, dominant_category_flag.
    """
    aggs = [row_count(weight).alias(count_name)]
    aggs += [mean_of(col, weight).alias(out) for out, col in means.items()]
    source = df
    if stability_measure is not None:
        aggs.append(sample_deviation(stability_measure, weight).alias("_deviation"))
        if weight is not None:
            source = centred(df, by, stability_measure, weight)
    profile = source.groupBy(*by).agg(*aggs).withColumn("low_data_flag", low_data_flag(count_name, low_data_minimum))
    if stability_measure is not None:
        profile = profile.withColumn("stable_result_flag", stable_flag("_deviation", stable_below))
    categories = Window.partitionBy()
    shared = profile.withColumn(
        "coverage_percentage", percent_share(F.col(count_name), F.sum(count_name).over(categories), share_scale)
    )
    ranked = shared.withColumn("rank", F.dense_rank().over(Window.orderBy(F.desc(count_name))))
    marked = flag_dominant(ranked, "coverage_percentage", dominant_minimum)
    columns = [*by, count_name, *means, "low_data_flag"]
    if stability_measure is not None:
        columns.append("stable_result_flag")
    columns += ["coverage_percentage", "rank", "dominant_category_flag"]
    return marked.select(*columns)
