"""Rate changes and films entered twice, on rows written by hand."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from strata.jobs import gold
from strata.plans import versions


def test_rate_changes(spark):
    rows = [
        (1, "0.99", datetime(2024, 1, 1)), (1, "2.99", datetime(2024, 1, 3)), (1, "0.99", datetime(2024, 1, 2)), (1, "0.99", datetime(2024, 1, 2)),
        (2, "0.99", datetime(2024, 1, 1)), (2, "0.99", datetime(2024, 1, 9)),
        (3, None, datetime(2024, 1, 1)), (3, "2.99", datetime(2024, 1, 2)), (3, "-1.00", datetime(2024, 1, 3)),
        (4, "0.00", datetime(2024, 1, 1)), (4, "4.99", datetime(2024, 1, 1)), (4, "2.99", datetime(2024, 1, 1)),
        *[(5, rate, datetime(2024, 1, 4 + i % 9)) for i in range(400) for rate in (["4.99"] if i % 9 == 8 else ["2.99"])],
    ]
    films = spark.createDataFrame([(i, Decimal(r) if r else None, t) for i, r, t in rows], "film_id long, rental_rate decimal(4,2), last_update timestamp_ntz")
    films = films.select(
        "film_id", F.lit("x").alias("title"), F.lit(2000).alias("release_year"), F.lit(1).cast("short").alias("language_id"),
        "rental_rate", F.lit(60).cast("short").alias("length"), F.lit("G").alias("rating"), "last_update",
    )
    found = sorted(tuple(r) for r in versions.rate_changes(films).collect())
    assert found == [(1, 0.99, 2.99, 2), (4, 2.99, 4.99, 3), (5, 2.99, 4.99, 2)]


def test_same_title(spark):
    rows = [
        (1, "Blue\tSky", 2000), (2, " BLUE  SKY ", 2000), (3, "Blue Sky", 2001), (4, "Bluesky", 2000),
        (5, "\t", 2000), (6, " ", 2000), (7, "X", None), (8, "x", None),
    ]
    silver = spark.createDataFrame(rows, "film_id int, title string, release_year int")
    found = sorted(tuple(r) for r in versions.same_title(silver).collect())
    assert found == [(1, "Blue\tSky", 2000, "BLUE SKY", 2), (2, " BLUE  SKY ", 2000, "BLUE SKY", 2)]


def test_rates_by_length_add_up_to_the_films(spark, data_root):
    tables = f"{data_root}/odd"
    counts = gold.rental_rates_by_length(spark, tables).groupBy("length").agg(F.sum("films").alias("films"))
    films = gold.films_by_length(spark, tables).select("length", "films_per_length")
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, films.collect()))
