"""Constants and schemas of the film-catalogue preset.

Rules are functions because Spark columns are built against an active session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# The seven columns extracted from the source, with their source types.
SOURCE_SCHEMA = StructType(
    [
        StructField("film_id", LongType()),
        StructField("title", StringType()),
        StructField("release_year", IntegerType()),
        StructField("language_id", ShortType()),
        StructField("rental_rate", DecimalType(4, 2)),
        StructField("length", ShortType()),
        StructField("rating", StringType()),
    ]
)
SOURCE_COLUMNS = tuple(f.name for f in SOURCE_SCHEMA.fields)

# The catalogue feed as delivered: seven text columns plus where and when each line was
# landed (a wall-clock UTC time without zone).
FEED_SCHEMA = StructType(
    [
        StructField("film_id", StringType()),
        StructField("title", StringType()),
        StructField("release_year", StringType()),
        StructField("language_id", StringType()),
        StructField("rental_rate", StringType()),
        StructField("length", StringType()),
        StructField("rating", StringType()),
        StructField("feed_file", StringType()),
        StructField("line_number", LongType()),
        StructField("received_at", TimestampNTZType()),
    ]
)
FEED_VALUE_COLUMNS = SOURCE_COLUMNS
FEED_NUMBER_COLUMNS = ("film_id", "release_year", "language_id", "rental_rate", "length")

LANGUAGES_SCHEMA = StructType(
    [
        StructField("language_id", LongType()),
        StructField("name", StringType()),
        StructField("last_update", TimestampNTZType()),
    ]
)

# Silver types of the cast columns.
SILVER_TYPES = {"film_id": "int", "release_year": "int", "rental_rate": "double", "length": "int"}

# Survivor order per film id (ascending, NULLs last); language_id only breaks full ties.
SURVIVOR_ORDER = ("title", "release_year", "rating", "rental_rate", "length", "language_id")

# Audience ratings kept in silver; everything else becomes the fallback.
ALLOWED_RATINGS = ("G", "PG", "PG-13", "R", "NC-17", "UNRATED")
RATING_FALLBACK = "UNRATED"

# Release years before this one are flagged as a quality issue.
FIRST_VALID_RELEASE_YEAR = 1900
INVALID_RELEASE_YEAR = "INVALID_RELEASE_YEAR"

# Audit constants stamped on silver rows.
SILVER_LAYER = "silver"
PIPELINE_VERSION = "v1.0"
DEFAULT_ENVIRONMENT = "local"

# Length segments: below 50 minutes short, below 100 medium, else long.
SEGMENT_UPPER_BOUNDS = (50, 100)
SEGMENT_LABELS = ("short", "medium", "long")

# Thresholds of the analytics flags.
LOW_DATA_MINIMUM = 30
STABLE_DEVIATION_BELOW = 0.5
RELIABLE_MODE_MINIMUM = 3
DOMINANT_SHARE_MINIMUM = 40.0
QUARTILES = (0.25, 0.5, 0.75)

GOLD_JOB_VERSION = "v1"

SILVER_SCHEMA = StructType(
    [
        StructField("film_id", IntegerType()),
        StructField("title", StringType()),
        StructField("release_year", IntegerType()),
        StructField("rating", StringType()),
        StructField("rental_rate", DoubleType()),
        StructField("length", IntegerType()),
        StructField("silver_processed_at", TimestampType()),
        StructField("data_layer", StringType()),
        StructField("source_table", StringType()),
        StructField("pipeline_version", StringType()),
        StructField("environment", StringType()),
        StructField("has_quality_issues", BooleanType()),
        StructField("quality_issue_reason", StringType()),
    ]
)
SILVER_COLUMNS = tuple(f.name for f in SILVER_SCHEMA.fields)

LIST_OF_RATES = ArrayType(DoubleType())


def row_rules() -> dict[str, Column]:
    """The four rules a prepared row must pass to reach silver, in report order."""
    return {
        "film_id_positive": F.col("film_id") > 0,
        "title_not_null": F.col("title").isNotNull(),
        "rental_rate_non_negative": F.col("rental_rate") >= 0,
        "length_positive": F.col("length") > 0,
    }


def quality_issues() -> dict[str, Column]:
    """Conditions that keep a silver row out of gold, by reason."""
    return {INVALID_RELEASE_YEAR: F.col("release_year") < FIRST_VALID_RELEASE_YEAR}


# Published tables, by layer path.
BRONZE_FILM = "bronze/film"
BRONZE_FEED = "bronze/film_feed"
SILVER_FILM = "silver/film"
SILVER_FEED = "silver/film_feed"
SILVER_REJECTED = "silver/film_rejected"
SILVER_HISTORY = "silver/film_history"
SILVER_CATALOGUE = "silver/film_catalogue"
#: Winning source rows in buckets, from which loads of changed rows keep silver current.
SILVER_WINNERS = "silver/film_winners"
#: Up to when changed source rows have been loaded.
LOADED = "bronze/film_loaded"
FILM_DETAIL = "gold/analytics/marts/film_detail"

STAR_TABLES = (
    "gold/star/dim_film",
    "gold/star/dim_rating",
    "gold/star/dim_length_segment",
    "gold/star/fact_film",
)

# Analytics tables in publishing order (the mart last), with their job names.
ANALYTICS_JOBS = {
    "gold/analytics/metrics/film_length": "gold_film_length_metrics",
    "gold/analytics/metrics/rental_rate": "gold_rental_rate_metrics",
    "gold/analytics/aggregations/films_by_rating": "gold_film_metrics_by_rating",
    "gold/analytics/aggregations/films_by_length": "gold_film_metrics_by_length",
    "gold/analytics/coverage/ratings": "gold_coverage_ratings",
    "gold/analytics/coverage/length_segments": "gold_coverage_length_segments",
    "gold/analytics/rankings/films_per_length": "gold_rankings_more_films_per_length",
    "gold/analytics/rankings/films_per_rating": "gold_rankings_more_films_per_rating",
    "gold/analytics/quality/low_data_by_rating": "gold_quality_low_data_by_rating",
    "gold/analytics/quality/stability_by_rating": "gold_quality_stability_by_rating",
    "gold/analytics/quality/mode_reliability_by_length": "gold_quality_mode_reliability_by_length",
    "gold/analytics/insights/global_rating_mode": "gold_most_rating_mode",
    "gold/analytics/insights/rating_mode_by_length": "gold_rating_mode_by_length",
    "gold/analytics/insights/length_percentiles": "gold_length_percentiles",
    "gold/analytics/insights/rental_rate_percentiles": "gold_rental_rate_percentiles",
    "gold/analytics/marts/film_overview": "gold_mart_film_overview",
}
ANALYTICS_TABLES = tuple(ANALYTICS_JOBS)
