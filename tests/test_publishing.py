"""Publishing: bronze to gold in a lake, reruns replace, failed gates keep old tables."""

from __future__ import annotations

from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from strata.jobs import refresh
from strata.jobs.inputs import film_feed, film_source, film_versions
from strata.operators.checks import GateError
from strata.plans import film as spec
from strata.plans.feed import bronze_feed
from strata.sources.lake import Lake
from tests.film_rows import film_rows


def test_full_refresh_writes_all_tables_and_reruns_the_same(spark, data_root, scratch):
    lake = Lake(f"{scratch}/lake", "dev")
    source = film_source(spark, f"{data_root}/sf0.001")
    first = refresh.refresh_everything(spark, source, lake)
    assert [name for name, _ in first] == [
        spec.BRONZE_FILM, spec.SILVER_FILM, *spec.STAR_TABLES, *spec.ANALYTICS_TABLES
    ]
    assert dict(first)[spec.BRONZE_FILM] == source.count()
    for name, rows in first:
        assert lake.read(spark, name).count() == rows
    second = refresh.refresh_everything(spark, source, lake)
    assert second == first
    stamps = lake.read(spark, "gold/analytics/marts/film_overview").select("execution_ts").distinct().count()
    assert stamps == 1


def test_one_timestamp_per_run(spark, data_root, scratch):
    lake = Lake(f"{scratch}/lake", "dev")
    at = datetime(2030, 1, 2, 3, 4, 5, tzinfo=timezone.utc)
    refresh.refresh_everything(spark, film_source(spark, f"{data_root}/sf0.001"), lake, at)
    for table in ["gold/star/fact_film", *spec.ANALYTICS_TABLES]:
        stamps = lake.read(spark, table).select(F.date_format("execution_ts", "yyyy-MM-dd HH:mm:ss")).distinct()
        assert [r[0] for r in stamps.collect()] == ["2030-01-02 03:04:05"], table


def test_failed_silver_gate_keeps_previous_table(spark, data_root, scratch):
    lake = Lake(f"{scratch}/lake", "dev")
    refresh.refresh_everything(spark, film_source(spark, f"{data_root}/sf0.001"), lake)
    before = lake.read(spark, spec.SILVER_FILM).count()
    broken = film_rows(spark, [(0, "x", 2000, 1.0, 60, "PG"), (-1, "y", 2000, 1.0, 60, "PG")])
    with pytest.raises(GateError):
        refresh.refresh_everything(spark, broken, lake)
    assert lake.read(spark, spec.BRONZE_FILM).count() == 2
    assert lake.read(spark, spec.SILVER_FILM).count() == before


def test_a_write_that_fails_keeps_the_previous_table(spark, scratch):
    lake = Lake(f"{scratch}/lake", "dev")
    lake.write(spark.range(5), "silver/numbers")
    broken = spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("broken"))).alias("id"))
    with pytest.raises(Exception, match="broken"):
        lake.write(broken, "silver/numbers")
    assert lake.read(spark, "silver/numbers").count() == 5


def test_a_run_that_ends_at_any_point_leaves_a_readable_table(spark, scratch):
    lake = Lake(f"{scratch}/lake", "dev")
    with pytest.raises(FileNotFoundError):
        lake.read(spark, "silver/numbers")
    lake.stage(spark.range(1), "silver/numbers")
    with pytest.raises(FileNotFoundError):  # written, but never published
        lake.read(spark, "silver/numbers")
    lake.write(spark.range(5), "silver/numbers")
    files = {path: path.stat().st_mtime_ns for path in Path(lake.location(spark, "silver/numbers")).iterdir()}
    reader = lake.read(spark, "silver/numbers")
    staged = lake.stage(reader.limit(2), "silver/numbers")  # a run that stops here
    (Path(lake.path("silver/numbers")) / "0123").mkdir()  # or here, in the middle of its write
    assert lake.read(spark, "silver/numbers").count() == 5
    assert lake.publish(spark, staged) == 2 and lake.read(spark, "silver/numbers").count() == 2
    assert {path: path.stat().st_mtime_ns for path in files} == files  # no data was moved or changed
    assert reader.count() == 5
    for rows in range(3, 14):
        lake.write(spark.range(rows), "silver/numbers")
        assert lake.read(spark, "silver/numbers").count() == rows


def test_a_failed_gate_leaves_later_tables_as_they_were(spark, data_root, scratch):
    lake = Lake(f"{scratch}/lake", "dev")
    refresh.refresh_everything(spark, film_source(spark, f"{data_root}/sf0.001"), lake)
    before = {name: lake.read(spark, name).count() for name in spec.ANALYTICS_TABLES}
    nothing_trusted = film_rows(spark, [(1, "x", 1800, 1.0, 60, "PG")])
    with pytest.raises(GateError):
        refresh.refresh_everything(spark, nothing_trusted, lake)
    later = spec.ANALYTICS_TABLES[spec.ANALYTICS_TABLES.index("gold/analytics/aggregations/films_by_rating") :]
    assert {name: lake.read(spark, name).count() for name in later} == {name: before[name] for name in later}


def test_the_quarantine_explains_a_gate_that_fails(spark, scratch):
    lake = Lake(f"{scratch}/lake", "dev")
    with pytest.raises(GateError):
        refresh.refresh_everything(spark, film_rows(spark, [(0, "x", 2000, 1.0, 60, "PG")]), lake)
    assert lake.read(spark, spec.SILVER_REJECTED).count() == 1


def test_the_feed_is_published_with_times_in_utc(spark, data_root, scratch):
    lake, feed = Lake(f"{scratch}/lake", "dev"), film_feed(spark, f"{data_root}/odd")
    manifest = dict(refresh.publish_feed(spark, feed, lake))
    assert manifest[spec.BRONZE_FEED] == feed.count() and manifest[spec.SILVER_FEED] > 0

    def first():
        return bronze_feed(feed).agg(F.min(F.unix_micros("received_at"))).first()[0]

    in_utc = first()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert first() == in_utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_settings_are_checked_before_any_table(spark):
    with pytest.raises(ValueError):
        Lake("", "dev")
    with pytest.raises(ValueError):
        Lake("/somewhere", "")
    with pytest.raises(ValueError):
        refresh.publish_bronze(spark.range(3), Lake("/nowhere", "dev"))


def test_both_sources_reach_gold(spark, data_root, scratch):
    lake, tables = Lake(f"{scratch}/lake", "dev"), f"{data_root}/odd"
    films, feed = film_versions(spark, tables), film_feed(spark, tables)
    manifest = refresh.refresh_both_sources(spark, films, feed, lake)
    assert [name for name, _ in manifest] == [
        spec.BRONZE_FILM, spec.BRONZE_FEED, spec.SILVER_CATALOGUE, *spec.STAR_TABLES, *spec.ANALYTICS_TABLES
    ]
    catalogue = lake.read(spark, spec.SILVER_CATALOGUE)
    assert catalogue.where("source_table = 'film_feed'").count() > 0
    trusted = catalogue.where("NOT has_quality_issues").count()
    assert dict(manifest)["gold/star/fact_film"] == dict(manifest)["gold/star/dim_film"] == trusted
    assert lake.read(spark, spec.BRONZE_FILM).columns == list(spec.SOURCE_COLUMNS)
    assert refresh.refresh_both_sources(spark, films, feed, lake) == manifest


def test_quarantine_beside_silver(spark, data_root, scratch):
    lake = Lake(f"{scratch}/lake", "dev")
    refresh.refresh_everything(spark, film_source(spark, f"{data_root}/sf0.001"), lake)
    quarantine = lake.read(spark, spec.SILVER_REJECTED)
    assert quarantine.where(F.size("reject_reasons") == 0).count() == 0
    assert quarantine.count() > 0


def test_star_joins_without_losing_or_gaining_rows(spark, data_root, scratch):
    lake = Lake(f"{scratch}/lake", "dev")
    refresh.refresh_everything(spark, film_source(spark, f"{data_root}/sf0.01"), lake)
    fact = lake.read(spark, "gold/star/fact_film")
    for dim, key in [("dim_film", "film_id"), ("dim_rating", "rating"), ("dim_length_segment", "length")]:
        table = lake.read(spark, f"gold/star/{dim}")
        assert table.select(key).distinct().count() == table.count()
        assert fact.join(table, key, "inner").count() == fact.count()
