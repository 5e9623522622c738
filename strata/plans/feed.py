"""Silver from the text catalogue feed: strict parsing, then the film silver steps.

Feed values arrive as text with surrounding controls, units, words, commas and
non-ASCII digits. A value converts only when it matches a strict grammar; anything
else (or blank text) becomes NULL, so the row rules then decide whether the row stays.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.text import is_blank_after_strip, parse_decimal_text, parse_int_text, strip_spaces
from strata.functions.times import utc_instant
from strata.plans import film as spec
from strata.plans.silver import finish_silver, survivors, valid_rows

# How each numeric feed column is read.
_PARSERS = {
    "film_id": parse_int_text,
    "release_year": parse_int_text,
    "language_id": parse_int_text,
    "rental_rate": parse_decimal_text,
    "length": parse_int_text,
}


def bronze_feed(feed: DataFrame) -> DataFrame:
    """The landed feed, unchanged, with the received time as the instant that it names in
    UTC, whatever the session's time zone."""
    return feed.withColumn("received_at", utc_instant("received_at"))


def prepare_feed(feed: DataFrame, *kept: str) -> DataFrame:
    """Feed lines as prepared film rows: numbers parsed strictly, the title trimmed of
    U+0020 spaces and the rating upper-cased without trimming; columns ``kept`` follow."""
    parsed = {name: parse(F.col(name)) for name, parse in _PARSERS.items()}
    return feed.select(
        parsed["film_id"].alias("film_id"),
        strip_spaces("title").alias("title"),
        parsed["release_year"].alias("release_year"),
        parsed["language_id"].alias("language_id"),
        parsed["rental_rate"].alias("rental_rate"),
        parsed["length"].alias("length"),
        F.upper(F.col("rating")).alias("rating"),
        *kept,
    )


def build_feed_silver(
    feed: DataFrame, at: datetime | None = None, environment: str = spec.DEFAULT_ENVIRONMENT
) -> DataFrame:
    """Silver film rows from the feed, with the same rules, survivors and flags."""
    return finish_silver(survivors(valid_rows(prepare_feed(feed))), at, environment, "film_feed")


def cast_failures(feed: DataFrame) -> DataFrame:
    """One row per (file, line, column) whose text is present, not blank, and unreadable.

    Lines landed twice are identical, so their failures collapse in a final distinct
    over the (few) failing values only.
    """
    candidates = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).alias("raw_value"),
            (F.col(name).isNotNull() & ~is_blank_after_strip(name) & parse(F.col(name)).isNull()).alias("_failed"),
        )
        for name, parse in _PARSERS.items()
    ]
    exploded = feed.select("feed_file", "line_number", F.inline(F.array(*candidates)))
    failures = exploded.where(F.col("_failed")).select("feed_file", "line_number", "column_name", "raw_value")
    return failures.dropDuplicates(["feed_file", "line_number", "column_name"])
