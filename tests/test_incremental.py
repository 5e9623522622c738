"""Loads of changed film rows, prices in force and the detail mart, on rows written by hand."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.jobs import incremental, refresh
from strata.jobs.inputs import film_versions
from strata.operators.checks import GateError
from strata.operators.history import in_force_at, versions
from strata.plans import film as spec
from strata.plans import silver
from strata.plans import versions as plan
from strata.sources.lake import Lake
from tests.test_history import films, lines

DAY = [datetime(2024, 1, 30) + timedelta(days=i) for i in range(8)]


def same_rows(one, other):
    return one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


def test_rows_find_the_span_in_force(spark):
    rng = np.random.default_rng(5)
    start = datetime(2020, 1, 31)
    changes = {(int(k), start + timedelta(hours=int(h))): int(v) for k, h, v in zip(rng.integers(0, 9, 400), rng.integers(0, 4000, 400), rng.integers(0, 3, 400), strict=True)}
    rows = spark.createDataFrame([(k, at, None if v == 2 else v) for (k, at), v in changes.items()], "k int, at timestamp_ntz, v int")
    asked = [(i, int(k), start + timedelta(hours=int(h))) for i, (k, h) in enumerate(zip(rng.integers(0, 11, 900), rng.integers(-99, 4100, 900), strict=True))]
    asks = spark.createDataFrame(asked, "id int, k int, asked timestamp_ntz")
    found = {r.id: r.in_force and (r.in_force.v,) for r in in_force_at(asks, "k", "asked", versions(rows, "k", "at", ["v"]), ["v"]).collect()}
    plain = {}
    for i, k, at in asked:
        earlier = [time for key, time in changes if key == k and time <= at]
        value = changes[k, max(earlier)] if earlier else None
        plain[i] = (None if value == 2 else value,) if earlier else None
    assert found == plain


def test_spans_stay_in_force_over_months_and_end_where_months_begin(spark):
    month = [datetime(2024, m, 1) for m in range(1, 9)]
    rows = spark.createDataFrame([(1, month[0], 1), (1, month[1], 2), (1, month[4], None), (2, month[2], 1)], "k int, at timestamp_ntz, v int")
    asked = [(0, 1, month[0]), (1, 1, month[1]), (2, 1, month[1] - timedelta(seconds=1)), (3, 1, month[3]), (4, 1, month[7]), (5, 2, month[1]), (6, 2, month[6]), (6, 2, month[6])]
    asks = spark.createDataFrame([*asked, (7, None, month[3]), (8, 1, None)], "id int, k int, asked timestamp_ntz")
    found = in_force_at(asks, "k", "asked", versions(rows, "k", "at", ["v"]), ["v"])
    assert sorted((r.id, r.in_force and r.in_force.v) for r in found.where("id != 4").collect()) == [(0, 1), (1, 2), (2, 1), (3, 2), (5, None), (6, 1), (6, 1)]
    assert [tuple(r.in_force) for r in found.where("id = 4").collect()] == [(None,)]  # a span that holds NULL


def test_prices_are_held_against_the_version_of_their_time(spark):
    extract = films(spark, (1, "A", 2000, "1.00", DAY[1]), (1, "A", 2000, "2.00", DAY[3]), (2, "Z", 1800, "0.00", DAY[0]))
    feed = lines(
        spark,
        (1, "x", "", "3", DAY[0]), (1, "x", "", "2", DAY[1]), (1, "x", "", "1", DAY[2]), (1, "x", "", "1", DAY[3]),
        (2, "x", "", "-0.0", DAY[4]), (2, "x", "", "NaN", DAY[4]), (3, "x", "", "1", DAY[4]), (1, "x", "", "-5", DAY[4]),
    )
    found = plan.price_audit(plan.spans(extract), feed.unionByName(feed)).collect()
    assert sorted((r.line_number, r.film_id, str(r.feed_rental_rate), r.catalogue_rental_rate) for r in found) == [
        (1, 1, "2.0", 1.0), (3, 1, "1.0", 2.0), (5, 2, "nan", 0.0)
    ]


def test_loads_of_changes_give_the_tables_of_a_full_run(spark, data_root, scratch):
    lake, rows = Lake(f"{scratch}/lake"), film_versions(spark, f"{data_root}/odd")
    for until in (datetime(2020, 1, 1), datetime(2024, 6, 1), None):
        incremental.load_changes(spark, rows, lake, until)
        seen = rows if until is None else rows.where(F.col("last_update") < F.lit(str(until)).cast("timestamp_ntz"))
        assert same_rows(lake.read(spark, spec.BRONZE_FILM), silver.extract(seen))
        loaded = lake.read(spark, spec.SILVER_FILM).drop("silver_processed_at")
        assert same_rows(loaded, silver.build_silver(seen).drop("silver_processed_at"))
    assert incremental.load_changes(spark, rows, lake).isEmpty()
    assert lake.read(spark, spec.BRONZE_FILM).count() == rows.count()


def test_a_load_that_ended_early_is_run_again(spark, scratch, monkeypatch):
    lake = Lake(f"{scratch}/lake")
    old = films(spark, (1, "B", 2000, "1.00", DAY[0]), (2, "C", 2000, "1.00", DAY[0]))
    incremental.load_changes(spark, old, lake)
    rows = old.unionByName(films(spark, (1, "A", 2000, "1.00", DAY[1]), (2, "D", 2000, "1.00", DAY[1]), (3, "E", None, "1.00", DAY[1])))
    with monkeypatch.context() as patch:
        patch.setattr(incremental, "gate_report", lambda _: (_ for _ in ()).throw(RuntimeError("lost")))
        with pytest.raises(RuntimeError):
            incremental.load_changes(spark, rows, lake)
    assert sorted(r.title for r in lake.read(spark, spec.SILVER_FILM).collect()) == ["B", "C"]
    changes = incremental.load_changes(spark, rows, lake)
    assert sorted((r.film_id, r.change, r.title) for r in changes.collect()) == [(1, "updated", "A"), (3, "inserted", "E")]
    assert lake.read(spark, spec.BRONZE_FILM).count() == 5


def test_a_small_load_leaves_other_parts_and_a_full_extract_starts_anew(spark, scratch):
    lake = Lake(f"{scratch}/lake")
    old = films(spark, *[(i, "A", 2000, "1.00", DAY[0]) for i in range(1, 200)])
    incremental.load_changes(spark, old, lake)
    before = set(lake.parts(spark, spec.SILVER_FILM).values())
    rows = old.unionByName(films(spark, (7, "0", 2000, "1.00", DAY[1])))
    incremental.load_changes(spark, rows, lake)
    assert len(before - set(lake.parts(spark, spec.SILVER_FILM).values())) == 1
    refresh.refresh_everything(spark, rows, lake)
    assert incremental.loaded_until(spark, lake) is None
    assert incremental.load_changes(spark, rows, lake).isEmpty()
    assert lake.read(spark, spec.BRONZE_FILM).count() == 200 and lake.read(spark, spec.SILVER_FILM).count() == 199


def test_nothing_valid_is_not_published(spark, scratch):
    lake = Lake(f"{scratch}/lake")
    with pytest.raises(GateError):
        incremental.load_changes(spark, films(spark, (0, "A", 2000, "1.00", DAY[0])), lake)
    assert lake.parts(spark, spec.SILVER_FILM) == {} and incremental.loaded_until(spark, lake) is None


def test_a_title_shared_by_many_films_is_found_whole(spark):
    rows = [(i, " a  b" if i % 2 else "A B", 2000) for i in range(500)] + [(900, "A B", 2001), (901, "", 2000), (902, " ", 2000)]
    found = plan.same_title(spark.createDataFrame(rows, "film_id int, title string, release_year int")).collect()
    assert sorted((r.film_id, r.films) for r in found) == [(i, 500) for i in range(500)]
