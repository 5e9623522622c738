"""Gold for the film catalogue: the star schema, the analytics tables and the mart.

All analytics derive from trusted rows through one shared aggregate, ``histogram``:
the number of trusted films per (rating, length, rental_rate). Its size is bounded by
the value domains (a handful of ratings, a smallint length, a decimal(4,2) rate), not
by the number of films, so every table is computed from a few thousand rows after a
single scan of silver. Each builder also accepts the trusted rows themselves
(``weight=None``); both give the same tables.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.bands import band
from strata.operators import analytics as A
from strata.operators import checks
from strata.operators import star
from strata.operators.audit import with_job
from strata.operators.marts import overview
from strata.operators.profile import with_position
from strata.plans import film as spec

# Column of the shared histogram holding how many trusted films a row stands for.
WEIGHT = "films_weight"
# What gold takes from silver.
COLUMNS = ("film_id", "title", "release_year", "rating", "rental_rate", "length")
MEANS = {"avg_rental_rate": "rental_rate", "avg_length": "length"}


def histogram(trusted: DataFrame) -> DataFrame:
    """Trusted films per (rating, length, rental_rate): the shared analytics aggregate."""
    return trusted.groupBy("rating", "length", "rental_rate").agg(F.count(F.lit(1)).alias(WEIGHT))


def with_segment(rows: DataFrame) -> DataFrame:
    """Add ``length_segment``: short below 50 minutes, medium below 100, else long."""
    return rows.withColumn("length_segment", band("length", spec.SEGMENT_UPPER_BOUNDS, spec.SEGMENT_LABELS))


# ---------------------------------------------------------------- star schema


def dim_film(trusted: DataFrame) -> DataFrame:
    """One row per trusted film with title and release year (silver is unique on id)."""
    return star.dimension(trusted, ["film_id"], ["title", "release_year"], keys_unique=True)


def dim_rating(rows: DataFrame) -> DataFrame:
    """Ratings that occur among trusted films."""
    return star.dimension(rows, ["rating"])


def dim_length_segment(rows: DataFrame) -> DataFrame:
    """Each observed length with its segment."""
    return star.banded_dimension(
        rows, "length", spec.SEGMENT_UPPER_BOUNDS, spec.SEGMENT_LABELS, "length_segment"
    )


def fact_film(trusted: DataFrame, at: datetime | None = None) -> DataFrame:
    """One row per trusted film: its three dimension keys, the rate and the run time."""
    return star.fact(trusted, ["film_id", "rating", "length"], ["rental_rate"], at)


def star_refs(dims: dict[str, DataFrame]) -> list[star.DimensionRef]:
    """The three dimensions as seen from the fact. Ratings are a conformed list of six
    values and lengths are smallint minutes, so those two are bounded and broadcast."""
    return [
        star.DimensionRef("dim_film", dims["dim_film"], "film_id"),
        star.DimensionRef("dim_rating", dims["dim_rating"], "rating", bounded=True),
        star.DimensionRef("dim_length_segment", dims["dim_length_segment"], "length", bounded=True),
    ]


def integrity(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Orphan fact keys and duplicated dimension keys, per dimension."""
    return star.integrity_report(fact, star_refs(dims))


def denormalized_fact(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Each fact row with its film title and year and its length segment."""
    refs = {r.name: r for r in star_refs(dims)}
    joined = star.star_join(
        fact,
        [(refs["dim_film"], ["title", "release_year"]), (refs["dim_length_segment"], ["length_segment"])],
    )
    return joined.select("film_id", "title", "release_year", "rating", "length", "length_segment", "rental_rate")


# ---------------------------------------------------------------- analytics tables


def film_length_metrics(rows: DataFrame, weight: str | None = None) -> DataFrame:
    return A.kpis(rows, "length", "total_films", "avg_length", "min_length", "max_length", weight)


def rental_rate_metrics(rows: DataFrame, weight: str | None = None) -> DataFrame:
    return A.kpis(rows, "rental_rate", "total_films", "avg_rental_rate", "min_rental_rate", "max_rental_rate", weight)


def films_by_rating(rows: DataFrame, weight: str | None = None) -> DataFrame:
    return A.summarize(rows, ["rating"], "films_per_rating", MEANS, weight=weight)


def films_by_length(rows: DataFrame, weight: str | None = None) -> DataFrame:
    return A.value_lists(
        rows, ["length"], "rental_rate", "films_per_length", "avg_rental_rate", "list_rental_rate", weight
    )


def rental_rates_by_length(rows: DataFrame, weight: str) -> DataFrame:
    """Films per length and rate, in rows that don't grow with the number of films."""
    return rows.groupBy("length", "rental_rate").agg(F.sum(weight).cast("bigint").alias("films"))


def coverage_ratings(rows: DataFrame, weight: str | None = None) -> DataFrame:
    return A.coverage(rows, ["rating"], "count_rating", weight=weight)


def coverage_length_segments(rows: DataFrame, weight: str | None = None) -> DataFrame:
    return A.coverage(with_segment(rows), ["length_segment"], "count_length_segment", weight=weight)


def rankings_films_per_length(rows: DataFrame, weight: str | None = None) -> DataFrame:
    return A.rank_by_frequency(rows, ["length"], "films", "rank", weight).select("length", "films", "rank")


def rankings_films_per_rating(rows: DataFrame, weight: str | None = None) -> DataFrame:
    return A.rank_by_frequency(rows, ["rating"], "films", "rank", weight).select("rating", "films", "rank")


def low_data_by_rating(rows: DataFrame, weight: str | None = None) -> DataFrame:
    return A.sample_size(rows, ["rating"], "films", spec.LOW_DATA_MINIMUM, weight=weight)


def stability_by_rating(rows: DataFrame, weight: str | None = None) -> DataFrame:
    return A.stability(
        rows,
        ["rating"],
        "rental_rate",
        "avg_rental_rate",
        "stddev_rental_rate",
        "films",
        spec.STABLE_DEVIATION_BELOW,
        weight=weight,
    )


def mode_reliability_by_length(rows: DataFrame, weight: str | None = None) -> DataFrame:
    return A.mode_reliability(
        rows, "rating", ["length"], spec.RELIABLE_MODE_MINIMUM, "mode_rating", "mode_frequency", weight=weight
    )


def global_rating_mode(rows: DataFrame, weight: str | None = None) -> DataFrame:
    return A.most_frequent(rows, "rating", (), "rating", "rating_count", weight)


def rating_mode_by_length(rows: DataFrame, weight: str | None = None) -> DataFrame:
    return A.most_frequent(rows, "rating", ["length"], "rating", "rating_count", weight)


def length_percentiles(rows: DataFrame, weight: str | None = None) -> DataFrame:
    return A.quantiles(rows, "length", spec.QUARTILES, ["p25_length", "median_length", "p75_length"], weight=weight)


def rental_rate_percentiles(rows: DataFrame, weight: str | None = None) -> DataFrame:
    names = ["p25_rental_rate", "median_rental_rate", "p75_rental_rate"]
    return A.quantiles(rows, "rental_rate", spec.QUARTILES, names, weight=weight)


def film_overview(rows: DataFrame, weight: str | None = None) -> DataFrame:
    """One row per rating: counts, means, low-data, stability, share, rank, dominance."""
    mart = overview(
        rows,
        ["rating"],
        "films_per_rating",
        MEANS,
        stability_measure="rental_rate",
        low_data_minimum=spec.LOW_DATA_MINIMUM,
        stable_below=spec.STABLE_DEVIATION_BELOW,
        dominant_minimum=spec.DOMINANT_SHARE_MINIMUM,
        weight=weight,
    )
    return mart.select(
        "rating",
        "films_per_rating",
        "avg_rental_rate",
        "avg_length",
        F.col("films_per_rating").alias("films"),
        "low_data_flag",
        "stable_result_flag",
        "coverage_percentage",
        "rank",
        "dominant_category_flag",
    )


def mart_gate_checks() -> list[checks.Check]:
    """The mart reports its row count and must have no NULL rating."""
    return [checks.row_count("mart_rows"), checks.not_null("rating", name="rating_not_null")]


Builder = Callable[[DataFrame, str | None], DataFrame]

# The published analytics tables by layer path, in publishing order (mart last).
ANALYTICS_BUILDERS: dict[str, Builder] = {
    "gold/analytics/metrics/film_length": film_length_metrics,
    "gold/analytics/metrics/rental_rate": rental_rate_metrics,
    "gold/analytics/aggregations/films_by_rating": films_by_rating,
    "gold/analytics/aggregations/films_by_length": films_by_length,
    "gold/analytics/coverage/ratings": coverage_ratings,
    "gold/analytics/coverage/length_segments": coverage_length_segments,
    "gold/analytics/rankings/films_per_length": rankings_films_per_length,
    "gold/analytics/rankings/films_per_rating": rankings_films_per_rating,
    "gold/analytics/quality/low_data_by_rating": low_data_by_rating,
    "gold/analytics/quality/stability_by_rating": stability_by_rating,
    "gold/analytics/quality/mode_reliability_by_length": mode_reliability_by_length,
    "gold/analytics/insights/global_rating_mode": global_rating_mode,
    "gold/analytics/insights/rating_mode_by_length": rating_mode_by_length,
    "gold/analytics/insights/length_percentiles": length_percentiles,
    "gold/analytics/insights/rental_rate_percentiles": rental_rate_percentiles,
    "gold/analytics/marts/film_overview": film_overview,
}


def analytics_table(path: str, rows: DataFrame, weight: str | None = None, at: datetime | None = None) -> DataFrame:
    """A published analytics table, stamped with its job name, version and run time."""
    return with_job(ANALYTICS_BUILDERS[path](rows, weight), spec.ANALYTICS_JOBS[path], spec.GOLD_JOB_VERSION, at)


# ---------------------------------------------------------------- further reports


def low_data_by_length(rows: DataFrame, weight: str | None = None) -> DataFrame:
    return A.sample_size(rows, ["length"], "films", spec.LOW_DATA_MINIMUM, weight=weight)


def length_kpis_by_rating(rows: DataFrame, weight: str | None = None) -> DataFrame:
    return A.summarize(
        rows, ["rating"], "films", {"avg_length": "length"}, {"min_length": "length"}, {"max_length": "length"}, weight
    )


def rating_counts_by_length(rows: DataFrame, weight: str | None = None) -> DataFrame:
    return A.group_counts(rows, ["length", "rating"], "films", weight)


def length_percentiles_by_rating(rows: DataFrame, weight: str | None = None) -> DataFrame:
    names = ["p25_length", "median_length", "p75_length"]
    return A.quantiles(rows, "length", spec.QUARTILES, names, by=["rating"], weight=weight)


def rental_rate_percentiles_by_rating(rows: DataFrame, weight: str | None = None) -> DataFrame:
    names = ["p25_rental_rate", "median_rental_rate", "p75_rental_rate"]
    return A.quantiles(rows, "rental_rate", spec.QUARTILES, names, by=["rating"], weight=weight)


def films_by_length_segment(rows: DataFrame, weight: str | None = None) -> DataFrame:
    return A.summarize(with_segment(rows), ["length_segment"], "films", MEANS, weight=weight)


def films_by_rating_and_segment(rows: DataFrame, weight: str | None = None) -> DataFrame:
    return A.summarize(with_segment(rows), ["rating", "length_segment"], "films", MEANS, weight=weight)


def segment_overview(rows: DataFrame, weight: str | None = None) -> DataFrame:
    return overview(
        with_segment(rows),
        ["length_segment"],
        "films",
        MEANS,
        stability_measure="rental_rate",
        low_data_minimum=spec.LOW_DATA_MINIMUM,
        stable_below=spec.STABLE_DEVIATION_BELOW,
        dominant_minimum=spec.DOMINANT_SHARE_MINIMUM,
        weight=weight,
    )


def stability_by_length_segment(rows: DataFrame, weight: str | None = None) -> DataFrame:
    return A.stability(
        with_segment(rows),
        ["length_segment"],
        "rental_rate",
        "avg_rental_rate",
        "stddev_rental_rate",
        "films",
        spec.STABLE_DEVIATION_BELOW,
        weight=weight,
    )


def rating_mode_by_segment(rows: DataFrame, weight: str | None = None) -> DataFrame:
    return A.mode_reliability(
        with_segment(rows),
        "rating",
        ["length_segment"],
        spec.RELIABLE_MODE_MINIMUM,
        "mode_rating",
        "mode_frequency",
        weight=weight,
    )


def rank_ratings_by_segment(rows: DataFrame, weight: str | None = None) -> DataFrame:
    return A.rank_within(with_segment(rows), ["length_segment"], ["rating"], "films", "rank", weight)


def coverage_by_rental_rate(rows: DataFrame, weight: str | None = None) -> DataFrame:
    return A.coverage(rows, ["rental_rate"], "films", weight=weight)


def films_by_release_year(trusted: DataFrame) -> DataFrame:
    return A.summarize(trusted, ["release_year"], "films", MEANS)


def rank_release_years(trusted: DataFrame) -> DataFrame:
    return A.rank_by_frequency(trusted, ["release_year"], "films").select("release_year", "films", "rank")


def rating_mode_by_release_year(trusted: DataFrame) -> DataFrame:
    return A.most_frequent(trusted, "rating", ["release_year"], "rating", "rating_count")


# The coverage and ranking reports, with the column that names a row's category and that of
# its films.
REPORTS = {
    "coverage_ratings": (coverage_ratings, "rating", "count_rating"),
    "coverage_length_segments": (coverage_length_segments, "length_segment", "count_length_segment"),
    "rankings_films_per_length": (rankings_films_per_length, "length", "films"),
    "rankings_films_per_rating": (rankings_films_per_rating, "rating", "films"),
}


def ordered_report(rows: DataFrame, weight: str | None = None) -> DataFrame:
    """The coverage and ranking reports in one table, each row with its place in reading order:
    the largest share or count first, then by category, lengths as numbers."""
    parts = []
    for name, (build, category, films) in REPORTS.items():
        table = build(rows, weight)
        shares = "coverage_percentage" in table.columns
        parts.append(
            table.select(
                F.lit(name).alias("report"),
                F.col(category).cast("string").alias("category"),
                F.col(films).cast("bigint").alias("films"),
                (F.col("coverage_percentage") if shares else F.lit(None)).cast("double").alias("coverage_percentage"),
                (F.lit(None) if shares else F.col("rank")).cast("int").alias("rank"),
            )
        )
    whole = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    size = F.coalesce("coverage_percentage", F.col("films").cast("double"))
    number = F.col("category").try_cast("int")
    placed = with_position(whole, "report", [size.desc(), number.asc(), F.col("category").asc()])
    columns = ["category", "films", "coverage_percentage", "rank"]
    return placed.select("report", F.col("position").cast("int").alias("position"), *columns)


def outliers(trusted: DataFrame, histogram: DataFrame, factor: float = 3.0) -> DataFrame:
    """Trusted films whose length or rental rate lies more than ``factor`` times the distance
    between the quartiles outside of them: one row for each film and measure.

    The quartiles are exact and come from the histogram; trusted films are only filtered.
    """
    found = []
    for measure in ("length", "rental_rate"):
        quartiles = A.quantiles(histogram, measure, [0.25, 0.75], ["low", "high"], weight=WEIGHT)
        reach = F.lit(factor) * (F.col("high").cast("double") - F.col("low").cast("double"))
        bounds = {
            "lower_bound": quartiles.select(F.col("low") - reach).scalar(),
            "upper_bound": quartiles.select(F.col("high") + reach).scalar(),
        }
        columns = ["film_id", F.lit(measure).alias("measure"), "title", F.col(measure).cast("double").alias("value")]
        films = trusted.select(*columns, *[bound.alias(name) for name, bound in bounds.items()])
        found.append(films.where("value < lower_bound OR value > upper_bound"))
    return found[0].unionByName(found[1])
