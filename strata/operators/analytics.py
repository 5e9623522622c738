"""Category analytics: KPIs, grouped summaries, value lists, quantiles, sample-size and
stability flags, shares, dense frequency ranks and modes.

Every operator aggregates first and only then applies windows or joins, so the work
after the first shuffle is proportional to the number of groups, not of rows:

* shares divide by a total taken from a scalar subquery (no cross join, no window over
  the whole table);
* dense ranks are computed over the distinct count values, of which a table of N rows
  has at most sqrt(2N), and joined back with a broadcast of that bounded table;
* modes and per-group winners use ``min(struct(...))``, which pre-aggregates in every
  map task, so a hot group never lands in one task;
* value lists are built from a (value, count) histogram, so the shuffle carries one row
  per distinct value rather than every row.

Every counting operator also takes ``weight``: the name of a column holding how many
rows each input row stands for. Passing a pre-aggregated histogram (one row per
distinct combination, with its count as weight) gives the same tables as the raw rows,
so one shared aggregate can feed many reports. With weights, quantiles are exact
(cumulative counts over the distinct values) and deviations are two-pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.numeric import percent_share

# Accuracy of the quantile sketches: a returned value's rank is within n / ACCURACY
# of the exact one, ten times tighter than the one-in-ten-thousand usually asked for.
DEFAULT_ACCURACY = 100_000


def row_count(weight: str | None = None) -> Column:
    """``count(*)``, or the sum of the weights (0 when there are none)."""
    if weight is None:
        return F.count(F.lit(1))
    return F.coalesce(F.sum(weight), F.lit(0)).cast("bigint")


def mean_of(measure: str, weight: str | None = None) -> Column:
    """Unrounded mean ignoring NULLs; weighted when ``weight`` is given."""
    if weight is None:
        return F.avg(measure)
    present_weight = F.sum(F.when(F.col(measure).isNotNull(), F.col(weight)))
    return F.try_divide(F.sum(F.col(measure) * F.col(weight)), present_weight.cast("double"))


def group_counts(df: DataFrame, by: Sequence[str], count_name: str, weight: str | None = None) -> DataFrame:
    """Rows per group (``count(*)``; NULL keys form a group)."""
    return df.groupBy(*by).agg(row_count(weight).alias(count_name))


def kpis(
    df: DataFrame, measure: str, count_name: str, mean: str, low: str, high: str, weight: str | None = None
) -> DataFrame:
    """One row: row count with mean, minimum and maximum of ``measure``.

    A global aggregate always returns its row, so empty input gives 0 and NULLs.
    """
    return df.agg(
        row_count(weight).alias(count_name),
        mean_of(measure, weight).alias(mean),
        F.min(measure).alias(low),
        F.max(measure).alias(high),
    )


def summarize(
    df: DataFrame,
    by: Sequence[str],
    count_name: str,
    means: Mapping[str, str] | None = None,
    minimums: Mapping[str, str] | None = None,
    maximums: Mapping[str, str] | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Per group: row count and unrounded means (plus optional extremes) of measures."""
    aggs = [row_count(weight).alias(count_name)]
    aggs += [mean_of(col, weight).alias(out) for out, col in (means or {}).items()]
    aggs += [F.min(col).alias(out) for out, col in (minimums or {}).items()]
    aggs += [F.max(col).alias(out) for out, col in (maximums or {}).items()]
    return df.groupBy(*by).agg(*aggs)


def value_lists(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    count_name: str,
    mean_name: str,
    list_name: str,
    weight: str | None = None,
) -> DataFrame:
    """Per group: row count, mean of ``value`` and the ascending list of every value.

    The list keeps repeats, so its size equals the group's count of non-NULL values.
    It is rebuilt from a (value, count) histogram: the shuffle moves one row per
    distinct value and group, and only the final projection expands the list.
    """
    hist = df.groupBy(*by, value).agg(row_count(weight).alias("_n"))
    present = F.col(value).isNotNull()
    pairs = F.collect_list(F.when(present, F.struct(F.col(value).alias("v"), F.col("_n").alias("n"))))
    grouped = hist.groupBy(*by).agg(
        F.sum("_n").alias(count_name),
        F.try_divide(F.sum(F.col(value) * F.col("_n")), F.sum(F.when(present, F.col("_n")))).alias(mean_name),
        F.array_sort(pairs).alias("_pairs"),
    )
    expanded = F.flatten(F.transform("_pairs", lambda p: F.array_repeat(p["v"], p["n"].cast("int"))))
    return grouped.select(*by, count_name, mean_name, expanded.alias(list_name))


def quantiles(
    df: DataFrame,
    measure: str,
    probabilities: Sequence[float],
    names: Sequence[str],
    by: Sequence[str] = (),
    accuracy: int = DEFAULT_ACCURACY,
    weight: str | None = None,
) -> DataFrame:
    """Quantiles that are always an observed value (never interpolated).

    The p-quantile is the smallest value v with at least p*n values <= v. On raw rows
    ``percentile_approx`` merges mergeable sketches in one pass with partial
    aggregation (rank error at most n / accuracy). On a weighted histogram the answer
    is exact: a running sum of weights over the distinct values of each group. NULL
    measures are ignored; with no values the quantiles are NULL.
    """
    if len(names) != len(probabilities):
        raise ValueError("one name per probability")
    if weight is not None:
        return _weighted_quantiles(df, measure, probabilities, names, by, weight)
    sketch = F.percentile_approx(measure, list(probabilities), accuracy).alias("_q")
    agg = df.groupBy(*by).agg(sketch) if by else df.agg(sketch)
    return agg.select(*by, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def _weighted_quantiles(
    df: DataFrame,
    measure: str,
    probabilities: Sequence[float],
    names: Sequence[str],
    by: Sequence[str],
    weight: str,
) -> DataFrame:
    present = F.col(measure).isNotNull()
    values = df.groupBy(*by, measure).agg(F.sum(F.when(present, F.col(weight))).alias("_w"))
    group = Window.partitionBy(*by)
    running = group.orderBy(measure).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = values.withColumns({"_cum": F.sum("_w").over(running), "_tot": F.sum("_w").over(group)})
    picks = [
        F.min(F.when(present & (F.col("_cum") >= F.lit(float(p)) * F.col("_tot")), F.col(measure))).alias(n)
        for p, n in zip(probabilities, names)
    ]
    if by:
        return cumulative.groupBy(*by).agg(*picks)
    return cumulative.agg(*picks)


def centred(df: DataFrame, by: Sequence[str], measure: str, weight: str) -> DataFrame:
    """Add ``_mean``, the weighted group mean of ``measure``, to every histogram row.

    The window runs over a histogram (one row per distinct value and group), so a
    window partition holds distinct values, never the underlying rows.
    """
    group = Window.partitionBy(*by)
    present_weight = F.when(F.col(measure).isNotNull(), F.col(weight))
    mean = F.sum(F.col(measure) * F.col(weight)).over(group) / F.sum(present_weight).over(group).cast("double")
    return df.withColumn("_mean", mean)


def sample_deviation(measure: str, weight: str | None = None) -> Column:
    """Aggregate: sample standard deviation (divisor n - 1, NULL below two values).

    Weighted input must come from ``centred``: the deviation is taken from the group
    mean in a second pass, which stays exact for constant groups where the one-pass
    sum-of-squares formula would cancel.
    """
    if weight is None:
        return F.stddev_samp(measure)
    present_weight = F.sum(F.when(F.col(measure).isNotNull(), F.col(weight)))
    spread = F.sum(F.col(weight) * F.pow(F.col(measure) - F.col("_mean"), 2))
    return F.when(present_weight > 1, F.sqrt(spread / (present_weight - 1).cast("double")))


def low_data_flag(count: Column | str, minimum: int) -> Column:
    """True when a group has fewer than ``minimum`` rows (exactly ``minimum`` is enough)."""
    c = F.col(count) if isinstance(count, str) else count
    return c < F.lit(minimum)


def sample_size(
    df: DataFrame,
    by: Sequence[str],
    count_name: str = "films",
    minimum: int = 30,
    flag: str = "low_data_flag",
    weight: str | None = None,
) -> DataFrame:
    """Per group: row count and whether it is below ``minimum``."""
    return group_counts(df, by, count_name, weight).withColumn(flag, low_data_flag(count_name, minimum))


def stable_flag(deviation: Column | str, below: float) -> Column:
    """True when the deviation is below ``below``; a NULL deviation is not stable."""
    d = F.col(deviation) if isinstance(deviation, str) else deviation
    return F.coalesce(d < F.lit(below), F.lit(False))


def stability(
    df: DataFrame,
    by: Sequence[str],
    measure: str,
    mean_name: str,
    deviation_name: str,
    count_name: str = "films",
    below: float = 0.5,
    flag: str = "stable_result_flag",
    weight: str | None = None,
) -> DataFrame:
    """Per group: mean, sample standard deviation (NULL for one row), count, stable flag."""
    source = df if weight is None else centred(df, by, measure, weight)
    stats = source.groupBy(*by).agg(
        mean_of(measure, weight).alias(mean_name),
        sample_deviation(measure, weight).alias(deviation_name),
        row_count(weight).alias(count_name),
    )
    return stats.withColumn(flag, stable_flag(deviation_name, below))


def with_share(counts: DataFrame, count_col: str, share_name: str = "coverage_percentage", scale: int = 2) -> DataFrame:
    """Add each group's percentage of the total of ``count_col`` over all groups.

    The total is a scalar subquery over the same grouped counts, so it costs no window
    over one partition and no cross join; Spark reuses the grouped exchange for it.
    """
    total = counts.agg(F.sum(count_col)).scalar()
    return counts.withColumn(share_name, percent_share(F.col(count_col), total, scale))


def coverage(
    df: DataFrame,
    by: Sequence[str],
    count_name: str,
    share_name: str = "coverage_percentage",
    scale: int = 2,
    weight: str | None = None,
) -> DataFrame:
    """Per group: row count and its share of all rows, rounded half up."""
    return with_share(group_counts(df, by, count_name, weight), count_name, share_name, scale)


def with_dense_rank(counts: DataFrame, count_col: str, rank_name: str = "rank") -> DataFrame:
    """Dense rank of every group by ``count_col``, largest first, ties sharing a rank.

    Ranks are taken over the distinct count values only. Distinct counts c1 < ... < ck
    of groups over N rows satisfy k(k+1)/2 <= N, so there are at most sqrt(2N) of them
    (about 1.4 million for 10^12 rows); that bounded table is ranked in one window and
    broadcast back, so the groups themselves are never gathered or re-shuffled.
    """
    levels = counts.select(F.col(count_col).alias("_level")).distinct()
    ranked = levels.withColumn(rank_name, F.dense_rank().over(Window.orderBy(F.desc("_level"))))
    joined = counts.join(F.broadcast(ranked), F.col(count_col) == F.col("_level"), "inner")
    return joined.drop("_level")


def rank_by_frequency(
    df: DataFrame, by: Sequence[str], count_name: str = "films", rank_name: str = "rank", weight: str | None = None
) -> DataFrame:
    """Per group: row count and its dense rank, most rows first."""
    return with_dense_rank(group_counts(df, by, count_name, weight), count_name, rank_name)


def rank_within(
    df: DataFrame,
    partition_by: Sequence[str],
    by: Sequence[str],
    count_name: str = "films",
    rank_name: str = "rank",
    weight: str | None = None,
) -> DataFrame:
    """Per (partition, group): row count and its dense rank within the partition.

    The window runs over grouped counts, so each window partition holds one row per
    distinct group value of that partition, never the underlying rows.
    """
    counts = group_counts(df, [*partition_by, *by], count_name, weight)
    window = Window.partitionBy(*partition_by).orderBy(F.desc(count_name))
    return counts.withColumn(rank_name, F.dense_rank().over(window))


def most_frequent(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    value_name: str | None = None,
    count_name: str = "count",
    weight: str | None = None,
) -> DataFrame:
    """The most frequent value of ``column`` (per group of ``by``) and its count.

    Ties go to the smallest value; a NULL value counts as a value but loses every tie.
    Without ``by`` the result has one row, or none for empty input.
    """
    value_name = value_name or column
    pairs = df.groupBy(*by, column).agg(row_count(weight).alias("_n"))
    best = F.min(
        F.struct(
            (-F.col("_n")).alias("_neg"),
            F.col(column).isNull().alias("_null"),
            F.col(column).alias("_v"),
        )
    ).alias("_best")
    if by:
        winners = pairs.groupBy(*by).agg(best)
    else:
        winners = pairs.agg(best).where(F.col("_best").isNotNull())
    return winners.select(
        *by,
        F.col("_best._v").alias(value_name),
        (-F.col("_best._neg")).alias(count_name),
    )


def mode_reliability(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    minimum: int = 3,
    value_name: str = "mode_value",
    count_name: str = "mode_frequency",
    flag: str = "mode_reliable_flag",
    weight: str | None = None,
) -> DataFrame:
    """``most_frequent`` per group, marked reliable when the winner occurs ``minimum`` times."""
    modes = most_frequent(df, column, by, value_name, count_name, weight)
    return modes.withColumn(flag, F.col(count_name) >= F.lit(minimum))
