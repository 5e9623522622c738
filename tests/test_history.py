"""Versions over time, merged sources, column profiles and positions, on rows written by hand."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.jobs import refresh
from strata.operators.checks import GateError
from strata.operators.history import in_force_by_month, versions
from strata.operators.profile import profile, with_position
from strata.plans import film as spec
from strata.plans import versions as plan
from strata.sources.lake import Lake

FILM = (
    "film_id long, title string, release_year int, language_id short, rental_rate decimal(4,2), length short, rating string, "
    "last_update timestamp_ntz"
)
FEED = ", ".join(f"{c} string" for c in (*spec.FEED_VALUE_COLUMNS, "feed_file")) + ", line_number long, received_at timestamp_ntz"


def films(spark, *rows):
    """Film rows from (film_id, title, year, rate, time)."""
    return spark.createDataFrame([(i, t, y, 1, Decimal(r), 60, "PG", at) for i, t, y, r, at in rows], FILM)


def lines(spark, *rows):
    """Feed lines from (film_id, title, year, rate, time)."""
    return spark.createDataFrame([(str(i), t, y, "1", r, "60", "PG", "a.csv", n, at) for n, (i, t, y, r, at) in enumerate(rows)], FEED)


def plain_versions(rows):
    """Versions by walking through each key's rows in order."""
    found = []
    for _, own in groupby(sorted(rows, key=lambda r: r[:2]), key=lambda r: r[0]):
        kept = []
        for row in own:
            if not kept or repr(kept[-1][2:]) != repr(row[2:]):
                kept.append(row)
        found += [(*row, after[1] if after else None) for row, after in zip(kept, [*kept[1:], None], strict=True)]
    return sorted(found, key=repr)


def test_versions_match_a_walk_through_the_rows(spark):
    rng = np.random.default_rng(4)
    values = [None, 1.0, 2.0, float("nan")]
    start = datetime(2020, 1, 31, 23)
    rows = [(int(rng.integers(0, 30)), start + timedelta(hours=i * 7), values[int(rng.integers(0, 4))], "x") for i in range(1500)]
    rows += [(99, start + timedelta(hours=i), values[i // 500], None) for i in range(1500)]  # a hot key with few changes
    df = spark.createDataFrame(rows, "k int, at timestamp_ntz, a double, b string").repartition(7)
    found = [(r.k, r.valid_from, r.a, r.b, r.valid_to) for r in versions(df, "k", "at", ["a", "b"]).collect()]
    assert repr(sorted(found, key=repr)) == repr(plain_versions(rows))  # NaN is no equal of itself


def test_versions_last_over_months_without_changes(spark):
    day = [datetime(2024, m, d) for m in range(1, 8) for d in (1, 20)]
    rows = [(1, day[0], "a"), (1, day[2], "a"), (1, day[4], "a"), (1, day[5], "b"), (1, day[6], "b"), (1, day[10], "b"), (1, day[12], "a")]
    rows += [(2, day[1], None), (2, day[3], None), (2, day[4], "a"), (3, day[0], "a"), (3, day[8], "b"), (3, day[9], "a"), (3, day[10], "a")]
    df = spark.createDataFrame([*rows, (None, day[0], "a"), (1, None, "c"), (4, None, "a")], "k int, at timestamp_ntz, v string")
    found = [(r.k, r.valid_from, r.v, r.valid_to) for r in versions(df, "k", "at", ["v"]).collect()]
    assert sorted(found, key=repr) == plain_versions(rows)  # rows without key or time are left out


def test_film_history_keeps_values_that_return_and_one_row_for_each_time(spark):
    day = [datetime(2024, 1, 30) + timedelta(days=i) for i in range(6)]
    rows = films(
        spark,
        (1, "A", 2000, "0.99", day[0]), (1, "B", 2000, "0.99", day[1]), (1, "B", 2000, "0.99", day[2]), (1, "A", 2000, "0.99", day[4]),
        (2, "Z", None, "1.00", day[3]), (2, "Y", None, "2.00", day[3]), (2, "Y", None, "2.00", day[3]), (3, "X", 2000, "-1.00", day[5]),
    )
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        found = plan.film_history(rows).withColumns({c: F.unix_seconds(c) for c in ("valid_from", "valid_to")}).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    seconds = [int((d - datetime(1970, 1, 1)).total_seconds()) for d in day]
    assert sorted((r.film_id, r.title, r.valid_from, r.valid_to, r.is_current) for r in found) == [
        (1, "A", seconds[0], seconds[1], False), (1, "A", seconds[4], None, True), (1, "B", seconds[1], seconds[4], False),
        (2, "Y", seconds[3], None, True),
    ]


def test_months_without_changes_are_counted(spark):
    rows = [(1, datetime(2023, 11, 5), datetime(2024, 2, 1), 2.0), (2, datetime(2024, 2, 29), None, 4.0), (3, datetime(2024, 2, 1), datetime(2024, 2, 2), 9.0), (4, datetime(2024, 4, 1), None, None)]
    spans = spark.createDataFrame(rows, "id int, valid_from timestamp_ntz, valid_to timestamp_ntz, rate double")
    found = sorted(map(tuple, in_force_by_month(spans, F.col("id") != 4, ["rate"]).collect()))
    months = [date(2023, 11, 1), date(2023, 12, 1), date(2024, 1, 1), date(2024, 2, 1), date(2024, 3, 1), date(2024, 4, 1)]
    assert found == list(zip(months, [1, 1, 1, 1, 1, 1], [2.0, 2.0, 2.0, 4.0, 4.0, 4.0], strict=True))
    assert in_force_by_month(spans.limit(0), F.lit(True), ["rate"]).count() == 0


def test_merging_takes_whole_rows_and_the_extract_at_equal_times(spark):
    early, late = datetime(2024, 1, 1), datetime(2024, 1, 2)
    extract = films(spark, (1, "old", 2000, "1.00", early), (2, "film", 2000, "1.00", late), (3, "B", 2000, "1.00", late), (3, "A", 1800, "1.00", late))
    feed = lines(spark, (1, "new", None, "NaN", late), (1, "broken", "2001", "-1", late + timedelta(1)), (2, "feed", "2000", "1", late), (4, "own", "2000", "1", early))
    found = {r.film_id: (r.title, r.release_year, r.source_table, r.has_quality_issues) for r in plan.merged_catalogue(extract, feed).collect()}
    assert found == {1: ("new", None, "film_feed", False), 2: ("film", 2000, "film", False), 3: ("A", 1800, "film", True), 4: ("own", 2000, "film_feed", False)}


def test_differences_between_sources(spark):
    at = datetime(2024, 1, 1)
    extract = films(spark, (1, "same", None, "0.00", at), (2, "Case", 2000, "1.00", at), (3, "only", 2000, "1.00", at), (5, "rate", None, "1.00", at))
    feed = lines(spark, (1, "same", None, "-0.0", at), (2, "case", None, "1", at), (4, "only", "2000", "1", at), (5, "rate", None, "NaN", at))
    found = {r.film_id: (r.difference, r.differing_columns) for r in plan.source_differences(extract, feed).collect()}
    assert found == {2: ("values", ["title", "release_year"]), 3: ("only_in_film", []), 4: ("only_in_feed", []), 5: ("values", ["rental_rate"])}


def test_a_history_without_films_is_not_published(spark, scratch):
    lake, at = Lake(f"{scratch}/lake", "dev"), datetime(2024, 1, 1)
    assert refresh.publish_history(spark, films(spark, (1, "A", 2000, "1.00", at)), lake) == 1
    with pytest.raises(GateError):
        refresh.publish_history(spark, films(spark, (0, "A", 2000, "1.00", at)), lake)
    assert lake.read(spark, spec.SILVER_HISTORY).count() == 1


def test_profile_of_odd_values_reads_the_table_once(spark):
    rows = [(Decimal("-5.00"), " "), (Decimal("0.99"), ""), (Decimal("10.00"), "é"), (None, "\xa0"), (Decimal("0.99"), None), (None, "B\n")]
    df = spark.createDataFrame(rows, "n decimal(4,2), t string")
    found = {r.column_name: tuple(r)[1:] for r in profile(df).collect()}
    assert found == {"n": (2, None, 3, "-5.00", "10.00"), "t": (1, 2, 5, "", "é")}
    assert [tuple(r)[1:] for r in profile(df.limit(0)).orderBy("column_name").collect()] == [(0, None, 0, None, None), (0, 0, 0, None, None)]


def test_positions_follow_the_order_over_partitions(spark):
    rng = np.random.default_rng(9)
    rows = [("big" if i % 10 else "small", int(rng.integers(0, 300)), i) for i in range(4000)]
    found = with_position(spark.createDataFrame(rows, "g string, size int, id int").repartition(9), "g", [F.desc("size"), F.asc("id")]).collect()
    for group in ("big", "small"):
        own = sorted((r.position, -r.size, r.id) for r in found if r.g == group)
        assert [p for p, *_ in own] == list(range(1, len(own) + 1))
        assert [row[1:] for row in own] == sorted(row[1:] for row in own)
