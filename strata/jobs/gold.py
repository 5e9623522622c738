"""Gold jobs for the film catalogue: star schema, analytics tables and marts, each
computed from the film source through silver's trusted rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.jobs.silver import trusted_films
from strata.operators import checks
from strata.session import ensure_checkpoint_dir
from strata.plans import gold as plan


def _histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.histogram(trusted_films(spark, tables_dir))


def _star(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The fact and its dimensions built from one set of trusted rows.

    The trusted rows are checkpointed to the shared folder first, so the deduplication
    of the source runs once; the fact and the film dimension then both read the
    checkpoint, and their join on film id (unique on both sides, so never skewed) only
    re-partitions those rows instead of deduplicating the source twice.
    """
    ensure_checkpoint_dir(spark)
    trusted = trusted_films(spark, tables_dir).select(*plan.COLUMNS).checkpoint(eager=True)
    dims = {
        "dim_film": plan.dim_film(trusted),
        "dim_rating": plan.dim_rating(trusted),
        "dim_length_segment": plan.dim_length_segment(trusted),
    }
    return plan.fact_film(trusted), dims


def dim_film(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Film dimension: one row per trusted film with title and release year."""
    return plan.dim_film(trusted_films(spark, tables_dir))


def dim_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating dimension: ratings occurring among trusted films."""
    return plan.dim_rating(trusted_films(spark, tables_dir))


def dim_length_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each observed trusted length with its segment."""
    return plan.dim_length_segment(trusted_films(spark, tables_dir))


def fact_film(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Film fact: keys of the three dimensions, the rate and the run time."""
    return plan.fact_film(trusted_films(spark, tables_dir))


def fact_film_denormalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Star join for BI: each fact row with title, year and length segment."""
    fact, dims = _star(spark, tables_dir)
    return plan.denormalized_fact(fact, dims)


def star_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphan fact keys and duplicated keys per dimension of the star schema."""
    fact, dims = _star(spark, tables_dir)
    return plan.integrity(fact, dims)


def _published(path: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return plan.analytics_table(path, _histogram(spark, tables_dir), plan.WEIGHT)

    return job


film_length_metrics = _published("gold/analytics/metrics/film_length")
film_length_metrics.__doc__ = "Count, mean, minimum and maximum length of trusted films."
rental_rate_metrics = _published("gold/analytics/metrics/rental_rate")
rental_rate_metrics.__doc__ = "Count, mean, minimum and maximum rental rate of trusted films."
films_by_rating = _published("gold/analytics/aggregations/films_by_rating")
films_by_rating.__doc__ = "Per rating: trusted films, mean rental rate and mean length."
films_by_length = _published("gold/analytics/aggregations/films_by_length")
films_by_length.__doc__ = "Per length: trusted films, mean rate and the ascending list of all rates."
coverage_ratings = _published("gold/analytics/coverage/ratings")
coverage_ratings.__doc__ = "Each rating's percentage share of trusted films."
coverage_length_segments = _published("gold/analytics/coverage/length_segments")
coverage_length_segments.__doc__ = "Each length segment's percentage share of trusted films."
rankings_films_per_length = _published("gold/analytics/rankings/films_per_length")
rankings_films_per_length.__doc__ = "Lengths densely ranked by trusted films, most first."
rankings_films_per_rating = _published("gold/analytics/rankings/films_per_rating")
rankings_films_per_rating.__doc__ = "Ratings densely ranked by trusted films, most first."
low_data_by_rating = _published("gold/analytics/quality/low_data_by_rating")
low_data_by_rating.__doc__ = "Ratings backed by fewer than 30 trusted films."
stability_by_rating = _published("gold/analytics/quality/stability_by_rating")
stability_by_rating.__doc__ = "Per rating: mean and sample deviation of the rate, and a stability flag."
mode_reliability_by_length = _published("gold/analytics/quality/mode_reliability_by_length")
mode_reliability_by_length.__doc__ = "Per length: modal rating, its frequency and whether it occurs 3 times."
global_rating_mode = _published("gold/analytics/insights/global_rating_mode")
global_rating_mode.__doc__ = "The most frequent rating among trusted films."
rating_mode_by_length = _published("gold/analytics/insights/rating_mode_by_length")
rating_mode_by_length.__doc__ = "Per length: the most frequent rating and its count."
length_percentiles = _published("gold/analytics/insights/length_percentiles")
length_percentiles.__doc__ = "Quartiles of trusted film length."
rental_rate_percentiles = _published("gold/analytics/insights/rental_rate_percentiles")
rental_rate_percentiles.__doc__ = "Quartiles of trusted rental rate."
film_overview = _published("gold/analytics/marts/film_overview")
film_overview.__doc__ = "BI mart: one row per rating with counts, means, share, rank and flags."


def _report(builder):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return builder(_histogram(spark, tables_dir), plan.WEIGHT)

    job.__doc__ = builder.__doc__
    return job


low_data_by_length = _report(plan.low_data_by_length)
low_data_by_length.__doc__ = "Lengths backed by fewer than 30 trusted films."
length_kpis_by_rating = _report(plan.length_kpis_by_rating)
length_kpis_by_rating.__doc__ = "Per rating: trusted films with mean, minimum and maximum length."
rating_counts_by_length = _report(plan.rating_counts_by_length)
rating_counts_by_length.__doc__ = "Trusted films per (length, rating): the distribution behind the modes."
length_percentiles_by_rating = _report(plan.length_percentiles_by_rating)
length_percentiles_by_rating.__doc__ = "Quartiles of trusted length within each rating."
rental_rate_percentiles_by_rating = _report(plan.rental_rate_percentiles_by_rating)
rental_rate_percentiles_by_rating.__doc__ = "Quartiles of trusted rental rate within each rating."
films_by_length_segment = _report(plan.films_by_length_segment)
films_by_length_segment.__doc__ = "Per length segment: trusted films, mean rate and mean length."
films_by_rating_and_segment = _report(plan.films_by_rating_and_segment)
films_by_rating_and_segment.__doc__ = "Trusted films by rating and length segment with mean rate and length."
segment_overview = _report(plan.segment_overview)
segment_overview.__doc__ = "Overview mart by length segment: counts, means, share, rank and flags."
stability_by_length_segment = _report(plan.stability_by_length_segment)
stability_by_length_segment.__doc__ = "Per length segment: mean and sample deviation of the rate, stable flag."
rating_mode_by_segment = _report(plan.rating_mode_by_segment)
rating_mode_by_segment.__doc__ = "Per length segment: modal rating, its count and reliability."
rank_ratings_by_segment = _report(plan.rank_ratings_by_segment)
rank_ratings_by_segment.__doc__ = "Ratings densely ranked by trusted films within each length segment."
coverage_by_rental_rate = _report(plan.coverage_by_rental_rate)
coverage_by_rental_rate.__doc__ = "Each rental price point's percentage share of trusted films."


def films_by_release_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per release year (NULL one group): trusted films, mean rate and mean length."""
    return plan.films_by_release_year(trusted_films(spark, tables_dir))


def rank_release_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release years densely ranked by trusted films, most first."""
    return plan.rank_release_years(trusted_films(spark, tables_dir))


def rating_mode_by_release_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per release year: the most frequent rating and its count."""
    return plan.rating_mode_by_release_year(trusted_films(spark, tables_dir))


def mart_gate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gate the mart passes before it is written: row count and NULL ratings."""
    return checks.gate_report(film_overview(spark, tables_dir), plan.mart_gate_checks())


def rental_rates_by_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trusted films per length and rental rate: what ``films_by_length`` lists, as counts."""
    return plan.rental_rates_by_length(_histogram(spark, tables_dir), plan.WEIGHT)


def ordered_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage and rankings in reading order, each row with its position."""
    ensure_checkpoint_dir(spark)
    return plan.ordered_report(_histogram(spark, tables_dir).checkpoint(), plan.WEIGHT)


def film_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trusted films with a length or rental rate far from all others, with the bounds."""
    ensure_checkpoint_dir(spark)
    trusted = trusted_films(spark, tables_dir).select(*plan.COLUMNS).checkpoint()
    return plan.outliers(trusted, plan.histogram(trusted).checkpoint())
