"""Films over time and across sources: versions, changes, spellings and differences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.times import utc_instant
from strata.operators.cleanse import conform_domain, dedupe, fill_defaults, flag_issues
from strata.operators.history import in_force_at, in_force_by_month, versions
from strata.operators.marts import assemble
from strata.plans import film as spec
from strata.plans.feed import build_feed_silver, prepare_feed
from strata.plans.silver import build_silver, prepared_values, source_prefilter, valid_rows

#: What makes a film's version.
VALUES = ("title", "release_year", "rating", "rental_rate", "length")


def dated_rows(films: DataFrame) -> DataFrame:
    """Rule-passing source rows, prepared as for silver, with their ``last_update``."""
    values = [value.alias(name) for name, value in prepared_values().items()]
    return valid_rows(source_prefilter(films).select(*values, "last_update"))


def spans(films: DataFrame) -> DataFrame:
    """Every version of each film, with times without zone that mean UTC.

    Of rows changed at one time, silver's survivor order picks one.
    """
    rows = dedupe(dated_rows(films), ["film_id", "last_update"], spec.SURVIVOR_ORDER)
    return versions(conform_domain(rows, "rating", spec.ALLOWED_RATINGS, spec.RATING_FALLBACK), "film_id", "last_update", VALUES)


def film_history(films: DataFrame) -> DataFrame:
    """Every version of each film with the span in which it was valid."""
    times = [utc_instant(name).alias(name) for name in ("valid_from", "valid_to")]
    return spans(films).select("film_id", *VALUES, *times, F.col("valid_to").isNull().alias("is_current"))


def by_month(history: DataFrame) -> DataFrame:
    """Trusted films in force at the end of each month, with their mean rate and length."""
    unflagged = F.coalesce(F.col("release_year") >= spec.FIRST_VALID_RELEASE_YEAR, F.lit(True))
    months = in_force_by_month(history, unflagged, ["rental_rate", "length"])
    return months.select("month", F.col("open").alias("films"), "avg_rental_rate", "avg_length")


def merged_catalogue(films: DataFrame, feed: DataFrame) -> DataFrame:
    """The newest valid row of each film from either source. At equal times the extract wins
    over the feed, then silver's survivor order decides; values are never mixed."""
    extract = dated_rows(films).withColumnRenamed("last_update", "updated_at")
    lines = prepare_feed(feed.withColumn("updated_at", F.col("received_at")), "updated_at")
    both = [
        valid_rows(rows).withColumns({"language_id": F.col("language_id").cast("int"), "source_table": F.lit(name), "_source": F.lit(i)})
        for i, (name, rows) in enumerate({"film": extract, "film_feed": lines}.items())
    ]
    rows = both[0].unionByName(both[1]).withColumn("updated_at", utc_instant("updated_at"))
    rows = rows.withColumn("_age", -F.unix_micros("updated_at"))
    newest = dedupe(rows, ["film_id"], ["_age", "_source", *spec.SURVIVOR_ORDER])
    flagged = flag_issues(fill_defaults(newest, {"rating": spec.RATING_FALLBACK}), spec.quality_issues())
    conformed = conform_domain(flagged, "rating", spec.ALLOWED_RATINGS, spec.RATING_FALLBACK)
    return conformed.select("film_id", *VALUES, "source_table", "updated_at", "has_quality_issues", "quality_issue_reason")


def price_audit(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Valid feed lines whose rental rate differs from the one in force in ``history`` (see
    ``spans``) when they were received. Lines of films without a version by then are left out."""
    lines = valid_rows(prepare_feed(feed, "feed_file", "line_number", "received_at"))
    lines = lines.select("feed_file", "line_number", "film_id", "received_at", F.col("rental_rate").alias("feed_rental_rate"))
    lines = lines.dropDuplicates(["feed_file", "line_number"])
    priced = in_force_at(lines, "film_id", "received_at", history, ["rental_rate"])
    differing = priced.where(F.col("feed_rental_rate") != F.col("in_force.rental_rate"))
    return differing.select(
        "feed_file",
        "line_number",
        "film_id",
        utc_instant("received_at").alias("received_at"),
        "feed_rental_rate",
        F.col("in_force.rental_rate").alias("catalogue_rental_rate"),
    )


def source_differences(films: DataFrame, feed: DataFrame) -> DataFrame:
    """Films on which the silver tables of the two sources disagree."""
    return silver_differences(build_silver(films), build_feed_silver(feed))


def silver_differences(film: DataFrame, feed: DataFrame) -> DataFrame:
    """Films that one of two silver tables lacks, or whose values differ between them."""
    sides = [silver.select("film_id", F.struct(*VALUES).alias(side)) for side, silver in {"film": film, "feed": feed}.items()]
    both = sides[0].join(sides[1], "film_id", "full")
    missing = F.col("film").isNull() | F.col("feed").isNull()
    differing = [F.when(~F.col(f"film.{c}").eqNullSafe(F.col(f"feed.{c}")), F.lit(c)) for c in VALUES]
    columns = F.when(missing, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differing)))
    kind = F.when(F.col("feed").isNull(), "only_in_film").when(F.col("film").isNull(), "only_in_feed").otherwise("values")
    found = both.select("film_id", kind.alias("difference"), columns.alias("differing_columns"))
    return found.where((F.col("difference") != "values") | (F.size("differing_columns") > 0))


def rate_changes(films: DataFrame) -> DataFrame:
    """Films whose rows have two or more rental rates: the one seen last and the one before.

    Rows are first reduced to one for each film and rate, so a film with very many rows
    costs no more than its rates.
    """
    seen = dated_rows(films).groupBy("film_id", "rental_rate").agg(F.max("last_update").alias("seen"))
    latest = F.sort_array(F.collect_list(F.struct("seen", "rental_rate")), asc=False)
    changed = seen.groupBy("film_id").agg(latest.alias("rates")).where(F.size("rates") > 1)
    return changed.select(
        "film_id",
        F.col("rates")[1]["rental_rate"].alias("previous_rental_rate"),
        F.col("rates")[0]["rental_rate"].alias("current_rental_rate"),
        F.size("rates").cast("bigint").alias("distinct_rates"),
    )


#: Parts into which the films of one title are dealt.
TITLE_PARTS = 32


def same_title(silver: DataFrame) -> DataFrame:
    """Films that share title, apart from case and white space, and release year with others.

    Films are joined to their title's count in ``TITLE_PARTS`` parts by film id, so a title that
    very many films share is spread over tasks.
    """
    spaced = F.regexp_replace(F.upper("title"), r"[\x09-\x0D\x20]+", " ")
    films = silver.select("film_id", "title", "release_year", F.trim(spaced).alias("match_title"))
    films = films.where((F.col("match_title") != "") & F.col("release_year").isNotNull())
    shared = films.groupBy("match_title", "release_year").agg(F.count("*").alias("films")).where("films > 1")
    shared = shared.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(TITLE_PARTS - 1))))
    dealt = films.withColumn("part", F.pmod(F.xxhash64("film_id"), F.lit(TITLE_PARTS)).cast("int"))
    found = dealt.join(shared, ["match_title", "release_year", "part"])
    return found.select("film_id", "title", "release_year", "match_title", "films")


def film_detail(
    trusted: DataFrame, segments: DataFrame, duplicates: DataFrame, rates: DataFrame, titles: DataFrame, differences: DataFrame
) -> DataFrame:
    """One row for each trusted film with its length segment, its numbers of versions, rental
    rates and films of the same title (1 where the report lacks it), and how the feed differs."""
    parts = [
        duplicates.select("film_id", "versions"),
        rates.select("film_id", "distinct_rates"),
        titles.select("film_id", F.col("films").alias("same_title_films")),
        differences.select("film_id", F.col("difference").alias("source_difference")),
    ]
    counts = [F.coalesce(c, F.lit(1)).cast("bigint").alias(c) for c in ("versions", "distinct_rates", "same_title_films")]
    mart = assemble(trusted.select("film_id", *VALUES), parts, "film_id").join(segments, "length", "left")
    return mart.select("film_id", *VALUES, "length_segment", *counts, "source_difference")
