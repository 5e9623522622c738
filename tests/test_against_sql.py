"""Every deterministic job against DuckDB SQL stating its rows, on two table sets:
sf0.01 and a copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import duckdb
import pytest

from strata.jobs import feed, feed_sql, generic, generic_sql, gold, gold_sql, incremental, refresh, silver, silver_sql, stream, versions_sql
from tests.conftest import normalized_rows

RUN_TIME_COLUMNS = {"execution_ts", "silver_processed_at"}

CASES = {
    "bronze_film_extract": (silver.bronze_film_extract, silver_sql.BRONZE_FILM_EXTRACT_SQL),
    "bronze_snapshot_report": (silver.bronze_snapshot_report, silver_sql.BRONZE_SNAPSHOT_REPORT_SQL),
    "silver_film": (silver.silver_film, silver_sql.SILVER_FILM_SQL),
    "trusted_films": (silver.trusted_films, silver_sql.TRUSTED_FILMS_SQL),
    "silver_gate_report": (silver.silver_gate_report, silver_sql.SILVER_GATE_REPORT_SQL),
    "deduplicated_films": (silver.deduplicated_films, silver_sql.DEDUPLICATED_FILMS_SQL),
    "rejected_film_rows": (silver.rejected_film_rows, silver_sql.REJECTED_FILM_ROWS_SQL),
    "rejection_summary": (silver.rejection_summary, silver_sql.REJECTION_SUMMARY_SQL),
    "silver_reconciliation": (silver.silver_reconciliation, silver_sql.SILVER_RECONCILIATION_SQL),
    "duplicate_film_ids": (silver.duplicate_film_ids, silver_sql.DUPLICATE_FILM_IDS_SQL),
    "rating_conformance": (silver.rating_conformance, silver_sql.RATING_CONFORMANCE_SQL),
    "quality_flagged_films": (silver.quality_flagged_films, silver_sql.QUALITY_FLAGGED_FILMS_SQL),
    "quality_issue_summary": (silver.quality_issue_summary, silver_sql.QUALITY_ISSUE_SUMMARY_SQL),
    "films_by_language": (silver.films_by_language, silver_sql.FILMS_BY_LANGUAGE_SQL),
    "dim_language": (silver.dim_language, silver_sql.DIM_LANGUAGE_SQL),
    "dim_film": (gold.dim_film, silver_sql.DIM_FILM_SQL),
    "dim_rating": (gold.dim_rating, silver_sql.DIM_RATING_SQL),
    "dim_length_segment": (gold.dim_length_segment, silver_sql.DIM_LENGTH_SEGMENT_SQL),
    "fact_film": (gold.fact_film, silver_sql.FACT_FILM_SQL),
    "fact_film_denormalized": (gold.fact_film_denormalized, silver_sql.FACT_FILM_DENORMALIZED_SQL),
    "star_integrity_report": (gold.star_integrity_report, silver_sql.STAR_INTEGRITY_REPORT_SQL),
    "film_length_metrics": (gold.film_length_metrics, gold_sql.FILM_LENGTH_METRICS_SQL),
    "rental_rate_metrics": (gold.rental_rate_metrics, gold_sql.RENTAL_RATE_METRICS_SQL),
    "films_by_rating": (gold.films_by_rating, gold_sql.FILMS_BY_RATING_SQL),
    "films_by_length": (gold.films_by_length, gold_sql.FILMS_BY_LENGTH_SQL),
    "coverage_ratings": (gold.coverage_ratings, gold_sql.COVERAGE_RATINGS_SQL),
    "coverage_length_segments": (gold.coverage_length_segments, gold_sql.COVERAGE_LENGTH_SEGMENTS_SQL),
    "rankings_films_per_length": (gold.rankings_films_per_length, gold_sql.RANKINGS_FILMS_PER_LENGTH_SQL),
    "rankings_films_per_rating": (gold.rankings_films_per_rating, gold_sql.RANKINGS_FILMS_PER_RATING_SQL),
    "low_data_by_rating": (gold.low_data_by_rating, gold_sql.LOW_DATA_BY_RATING_SQL),
    "stability_by_rating": (gold.stability_by_rating, gold_sql.STABILITY_BY_RATING_SQL),
    "mode_reliability_by_length": (gold.mode_reliability_by_length, gold_sql.MODE_RELIABILITY_BY_LENGTH_SQL),
    "global_rating_mode": (gold.global_rating_mode, gold_sql.GLOBAL_RATING_MODE_SQL),
    "rating_mode_by_length": (gold.rating_mode_by_length, gold_sql.RATING_MODE_BY_LENGTH_SQL),
    "length_percentiles": (gold.length_percentiles, gold_sql.LENGTH_PERCENTILES_SQL),
    "rental_rate_percentiles": (gold.rental_rate_percentiles, gold_sql.RENTAL_RATE_PERCENTILES_SQL),
    "film_overview": (gold.film_overview, gold_sql.FILM_OVERVIEW_SQL),
    "mart_gate_report": (gold.mart_gate_report, gold_sql.MART_GATE_REPORT_SQL),
    "low_data_by_length": (gold.low_data_by_length, gold_sql.LOW_DATA_BY_LENGTH_SQL),
    "length_kpis_by_rating": (gold.length_kpis_by_rating, gold_sql.LENGTH_KPIS_BY_RATING_SQL),
    "rating_counts_by_length": (gold.rating_counts_by_length, gold_sql.RATING_COUNTS_BY_LENGTH_SQL),
    "length_percentiles_by_rating": (gold.length_percentiles_by_rating, gold_sql.LENGTH_PERCENTILES_BY_RATING_SQL),
    "rental_rate_percentiles_by_rating": (
        gold.rental_rate_percentiles_by_rating,
        gold_sql.RENTAL_RATE_PERCENTILES_BY_RATING_SQL,
    ),
    "films_by_length_segment": (gold.films_by_length_segment, gold_sql.FILMS_BY_LENGTH_SEGMENT_SQL),
    "films_by_rating_and_segment": (gold.films_by_rating_and_segment, gold_sql.FILMS_BY_RATING_AND_SEGMENT_SQL),
    "segment_overview": (gold.segment_overview, gold_sql.SEGMENT_OVERVIEW_SQL),
    "stability_by_length_segment": (gold.stability_by_length_segment, gold_sql.STABILITY_BY_LENGTH_SEGMENT_SQL),
    "rating_mode_by_segment": (gold.rating_mode_by_segment, gold_sql.RATING_MODE_BY_SEGMENT_SQL),
    "rank_ratings_by_segment": (gold.rank_ratings_by_segment, gold_sql.RANK_RATINGS_BY_SEGMENT_SQL),
    "films_by_release_year": (gold.films_by_release_year, gold_sql.FILMS_BY_RELEASE_YEAR_SQL),
    "rank_release_years": (gold.rank_release_years, gold_sql.RANK_RELEASE_YEARS_SQL),
    "rating_mode_by_release_year": (gold.rating_mode_by_release_year, gold_sql.RATING_MODE_BY_RELEASE_YEAR_SQL),
    "coverage_by_rental_rate": (gold.coverage_by_rental_rate, gold_sql.COVERAGE_BY_RENTAL_RATE_SQL),
    "bronze_film_feed": (feed.bronze_film_feed, feed_sql.BRONZE_FILM_FEED_SQL),
    "feed_cast_failures": (feed.feed_cast_failures, feed_sql.FEED_CAST_FAILURES_SQL),
    "silver_film_feed": (feed.silver_film_feed, feed_sql.SILVER_FILM_FEED_SQL),
    "silver_film_stream": (stream.silver_film_stream, silver_sql.SILVER_FILM_SQL),
    "films_by_rating_stream": (
        stream.films_by_rating_stream,
        gold_sql.FILMS_BY_RATING_SQL.replace(", 'gold_film_metrics_by_rating' AS job_name, 'v1' AS job_version", ""),
    ),
    "bronze_film_profile": (silver.bronze_film_profile, versions_sql.BRONZE_FILM_PROFILE_SQL),
    "film_history": (refresh.film_history, versions_sql.FILM_HISTORY_SQL),
    "catalogue_by_month": (silver.catalogue_by_month, versions_sql.CATALOGUE_BY_MONTH_SQL),
    "merged_film_catalogue": (refresh.merged_film_catalogue, versions_sql.MERGED_FILM_CATALOGUE_SQL),
    "film_source_differences": (silver.film_source_differences, versions_sql.FILM_SOURCE_DIFFERENCES_SQL),
    "ordered_report": (gold.ordered_report, versions_sql.ORDERED_REPORT_SQL),
    "film_outliers": (gold.film_outliers, versions_sql.FILM_OUTLIERS_SQL),
    "feed_price_audit": (silver.feed_price_audit, versions_sql.FEED_PRICE_AUDIT_SQL),
    "film_detail": (refresh.film_detail, versions_sql.FILM_DETAIL_SQL),
    "incremental_film_load": (incremental.incremental_film_load, versions_sql.INCREMENTAL_FILM_LOAD_SQL),
    "lineitem_flag_coverage": (generic.lineitem_flag_coverage, generic_sql.LINEITEM_FLAG_COVERAGE_SQL),
    "order_line_rank": (generic.order_line_rank, generic_sql.ORDER_LINE_RANK_SQL),
    "part_type_overview": (generic.part_type_overview, generic_sql.PART_TYPE_OVERVIEW_SQL),
    "part_brand_mode_by_size": (generic.part_brand_mode_by_size, generic_sql.PART_BRAND_MODE_BY_SIZE_SQL),
    "lineitem_quantity_percentiles": (
        generic.lineitem_quantity_percentiles,
        generic_sql.LINEITEM_QUANTITY_PERCENTILES_SQL,
    ),
}

TABLES = ("film", "film_feed", "languages", "lineitem", "part")


@pytest.fixture(scope="module")
def duck():
    connections = {}

    def connect(tables_dir: str):
        if tables_dir not in connections:
            con = duckdb.connect()
            con.execute("SET TimeZone = 'UTC'")
            for t in TABLES:
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
            connections[tables_dir] = con
        return connections[tables_dir]

    return connect


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, duck, name, tables):
    job, sql = CASES[name]
    tables_dir = f"{data_root}/{tables}"
    df = job(spark, tables_dir)
    kept = [c for c in df.columns if c not in RUN_TIME_COLUMNS]
    got = df.select(*kept).collect()
    result = duck(tables_dir).execute(sql)
    expected_columns = [d[0] for d in result.description]
    assert kept == expected_columns
    expected = result.fetchall()
    assert len(got) == len(expected)
    assert normalized_rows(got) == normalized_rows(expected)
