"""The film preset on hand-written rows: cleansing, survivors, flags and every figure."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.operators.checks import GateError, require
from strata.plans import gold, silver
from tests.film_rows import film_rows, golden_bronze


@pytest.fixture(scope="module")
def golden_silver(spark):
    return silver.build_silver(golden_bronze(spark)).cache()


def rows_by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_row_counts_through_silver(spark, golden_silver):
    bronze = golden_bronze(spark)
    assert silver.valid_rows(silver.prepare(bronze)).count() == 13
    assert golden_silver.count() == 11
    assert silver.trusted_films(golden_silver).count() == 10


def test_cleansing_and_survivors(golden_silver):
    films = rows_by(golden_silver, "film_id")
    assert films[1]["title"] == "Alpha" and films[1]["rating"] == "PG"
    assert films[5]["title"] == "" and films[5]["rating"] == "UNRATED"
    assert films[6]["rating"] == "UNRATED"
    assert films[8]["title"] == "Theta" and films[8]["rental_rate"] == 4.99
    assert films[9]["rental_rate"] == 2.99
    assert films[11]["has_quality_issues"] and films[11]["quality_issue_reason"] == "INVALID_RELEASE_YEAR"
    assert not films[3]["has_quality_issues"] and not films[4]["has_quality_issues"]
    assert films[4]["quality_issue_reason"] is None


def test_golden_overview(golden_silver):
    trusted = silver.trusted_films(golden_silver)
    mart = rows_by(gold.film_overview(gold.histogram(trusted), gold.WEIGHT), "rating")
    expected = {
        "PG": (4, 1.24, 49.75, True, True, 40.0, 1, True),
        "R": (2, 3.99, 110.0, True, False, 20.0, 2, False),
        "UNRATED": (2, 2.495, 99.5, True, False, 20.0, 2, False),
        "G": (1, 2.99, 130.0, True, False, 10.0, 3, False),
        "NC-17": (1, 2.99, 185.0, True, False, 10.0, 3, False),
    }
    assert set(mart) == set(expected)
    for rating, (n, rate, length, low, stable, share, rank, dominant) in expected.items():
        row = mart[rating]
        assert row["films_per_rating"] == n == row["films"]
        assert row["avg_rental_rate"] == pytest.approx(rate)
        assert row["avg_length"] == pytest.approx(length)
        assert (row["low_data_flag"], row["stable_result_flag"]) == (low, stable)
        assert (row["coverage_percentage"], row["rank"], row["dominant_category_flag"]) == (share, rank, dominant)


@pytest.mark.parametrize("weighted", [True, False])
def test_golden_figures(golden_silver, weighted):
    trusted = silver.trusted_films(golden_silver)
    rows, weight = (gold.histogram(trusted), gold.WEIGHT) if weighted else (trusted, None)
    segments = rows_by(gold.coverage_length_segments(rows, weight), "length_segment")
    assert {k: v["count_length_segment"] for k, v in segments.items()} == {"long": 5, "medium": 4, "short": 1}
    length = gold.film_length_metrics(rows, weight).first()
    assert (length.total_films, length.min_length, length.max_length) == (10, 49, 185)
    assert length.avg_length == pytest.approx(93.3)
    rate = gold.rental_rate_metrics(rows, weight).first()
    assert rate.avg_rental_rate == pytest.approx(2.391)
    q = gold.length_percentiles(rows, weight).first()
    assert (q.p25_length, q.median_length, q.p75_length) == (50, 99, 120)
    q = gold.rental_rate_percentiles(rows, weight).first()
    assert (q.p25_rental_rate, q.median_rental_rate, q.p75_rental_rate) == (0.99, 1.49, 2.99)
    lists = rows_by(gold.films_by_length(rows, weight), "length")
    assert lists[50]["list_rental_rate"] == [0.99, 1.49, 1.49]
    modes = rows_by(gold.mode_reliability_by_length(rows, weight), "length")
    assert (modes[50]["mode_rating"], modes[50]["mode_frequency"], modes[50]["mode_reliable_flag"]) == ("PG", 3, True)
    assert [length for length, m in modes.items() if m["mode_reliable_flag"]] == [50]
    assert rows_by(gold.rating_mode_by_length(rows, weight), "length")[100]["rating"] == "R"
    stability = rows_by(gold.stability_by_rating(rows, weight), "rating")
    assert stability["NC-17"]["stddev_rental_rate"] is None and not stability["NC-17"]["stable_result_flag"]


def test_low_data_boundary(spark):
    rows = [(i, f"t{i}", 2000, 1.0, 60, "PG") for i in range(1, 30)]
    rows += [(100 + i, f"u{i}", 2000, 1.0, 60, "R") for i in range(30)]
    trusted = silver.trusted_films(silver.build_silver(film_rows(spark, rows)))
    flags = {r.rating: r.low_data_flag for r in gold.low_data_by_rating(trusted).collect()}
    assert flags == {"PG": True, "R": False}


@pytest.mark.parametrize("weighted", [True, False])
def test_deviation_of_exactly_half_is_not_stable(spark, weighted):
    rows = [(1, "a", 2000, 1.0, 60, "PG"), (2, "b", 2000, 1.5, 60, "PG"), (3, "c", 2000, 2.0, 60, "PG")]
    trusted = silver.trusted_films(silver.build_silver(film_rows(spark, rows)))
    source, weight = (gold.histogram(trusted), gold.WEIGHT) if weighted else (trusted, None)
    row = gold.stability_by_rating(source, weight).first()
    assert row.stddev_rental_rate == pytest.approx(0.5)
    assert row.stable_result_flag is False


def test_reliable_mode_needs_three(spark):
    rows = [(1, "a", 2000, 1.0, 60, "PG"), (2, "b", 2000, 1.0, 60, "PG")]
    rows += [(3, "c", 2000, 1.0, 70, "R"), (4, "d", 2000, 1.0, 70, "R"), (5, "e", 2000, 1.0, 70, "R")]
    trusted = silver.trusted_films(silver.build_silver(film_rows(spark, rows)))
    flags = {r.length: r.mode_reliable_flag for r in gold.mode_reliability_by_length(trusted).collect()}
    assert flags == {60: False, 70: True}


def test_rounded_share_of_forty_is_dominant(spark):
    counts = spark.createDataFrame([("A", 9999), ("B", 15001)], "rating string, films_weight bigint")
    rows = counts.select("rating", F.lit(60).alias("length"), F.lit(1.0).alias("rental_rate"), "films_weight")
    mart = {r.rating: r for r in gold.film_overview(rows, gold.WEIGHT).collect()}
    assert mart["A"].coverage_percentage == 40.0 and mart["A"].dominant_category_flag


def test_gate_fails_without_valid_rows(spark):
    bronze = film_rows(spark, [(0, "x", 2000, 1.0, 60, "PG"), (1, None, 2000, 1.0, 60, "PG")])
    with pytest.raises(GateError) as failure:
        require(silver.gate_report(silver.build_silver(bronze)))
    assert [f["check"] for f in failure.value.failures] == ["not_empty"]


def test_gate_counts_duplicate_and_broken_rows(spark):
    rows = [(1, "a", 2000, 1.0, 60, "PG"), (1, "b", 2000, 1.0, 60, "PG"), (None, "c", 2000, -1.0, 0, "PG")]
    report = {r.check: r.violations for r in silver.gate_report(film_rows(spark, rows).select(
        F.col("film_id").cast("int").alias("film_id"), "title",
        F.col("rental_rate").cast("double").alias("rental_rate"), F.col("length").cast("int").alias("length"),
    )).collect()}
    assert report == {
        "not_empty": 0,
        "unique_film_id": 1,
        "film_id_positive": 0,
        "title_not_null": 0,
        "rental_rate_non_negative": 1,
        "length_positive": 1,
    }


def test_all_flagged_gives_empty_kpis_and_fails_rating_gate(spark):
    from strata.operators import checks

    bronze = film_rows(spark, [(1, "a", 1800, 1.0, 60, "PG"), (2, "b", 1066, 2.0, 70, "R")])
    built = silver.build_silver(bronze)
    require(silver.gate_report(built))
    trusted = silver.trusted_films(built)
    kpis = gold.film_length_metrics(gold.histogram(trusted), gold.WEIGHT).collect()
    assert len(kpis) == 1 and kpis[0].total_films == 0 and kpis[0].avg_length is None
    with pytest.raises(GateError):
        require(checks.gate_report(gold.films_by_rating(trusted), [checks.not_empty()]))


def test_survivor_ignores_row_order_and_partitioning(spark):
    bronze = golden_bronze(spark)
    expected = sorted(silver.deduplicated(bronze).collect())
    for seed in range(3):
        shuffled = bronze.orderBy(F.rand(seed)).repartition(5)
        assert sorted(silver.deduplicated(shuffled).collect()) == expected


def test_mart_equals_assembled_parts(golden_silver):
    from strata.operators.marts import assemble

    trusted = silver.trusted_films(golden_silver)
    h = gold.histogram(trusted)
    base = gold.films_by_rating(h, gold.WEIGHT)
    parts = [
        gold.low_data_by_rating(h, gold.WEIGHT),
        gold.stability_by_rating(h, gold.WEIGHT).select("rating", "stable_result_flag"),
        gold.coverage_ratings(h, gold.WEIGHT).select("rating", "coverage_percentage"),
        gold.rankings_films_per_rating(h, gold.WEIGHT).select("rating", "rank"),
    ]
    assembled = assemble(base, parts, "rating").withColumn(
        "dominant_category_flag", F.col("coverage_percentage") >= 40
    )
    columns = gold.film_overview(h, gold.WEIGHT).columns
    assert sorted(assembled.select(*columns).collect()) == sorted(gold.film_overview(h, gold.WEIGHT).collect())


def test_missing_part_leaves_nulls(spark):
    from strata.operators.marts import assemble

    base = spark.createDataFrame([("PG", 3), ("R", 2)], "rating string, films long")
    part = spark.createDataFrame([("PG", True)], "rating string, low_data_flag boolean")
    rows = {r.rating: r.low_data_flag for r in assemble(base, [part], "rating").collect()}
    assert rows == {"PG": True, "R": None}


def test_mart_gate_fails_on_null_rating(spark):
    from strata.operators import checks

    mart = spark.createDataFrame([("PG", 3), (None, 2)], "rating string, films long")
    with pytest.raises(GateError):
        require(checks.gate_report(mart, gold.mart_gate_checks()))
