"""Publishing jobs: land bronze, gate and publish silver, rebuild the star schema, the
analytics tables and the mart, and report what was written.

One refresh runs in one Spark session with one run timestamp. Every table is replaced
in full. Gates run on the staged table, so a failed gate leaves the previous table in
place and stops the refresh; tables published earlier in the run stay.

Silver is read once: its trusted rows are kept for the run, on disk where memory is short,
and feed the film-level star tables and a shared histogram of a few thousand rows, from
which all other tables are made.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.inputs import film_feed, film_source, film_versions
from strata.operators import checks
from strata.plans import film as spec
from strata.plans import gold, versions
from strata.plans.feed import bronze_feed, build_feed_silver
from strata.plans.silver import build_silver, duplicate_ids, extract, gate_report, rejected_rows, trusted_films
from strata.session import ensure_checkpoint_dir, shared_dir
from strata.sources.lake import Lake, Staged

Manifest = list[tuple[str, int]]
MANIFEST_SCHEMA = "table_name string, row_count bigint"

# Independent tables are published by concurrent Spark jobs from this many threads.
CONCURRENT_WRITES = 8


def _publish_all(spark: SparkSession, lake: Lake, steps: dict[str, Callable[[], Staged]]) -> Manifest:
    """Stage and gate independent tables as concurrent Spark jobs, then publish them one
    after another in the listed order.

    The first table whose stage or gate failed stops the run: it and all later ones keep
    their previous contents.
    """
    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        futures = {path: pool.submit(step) for path, step in steps.items()}
    return [(path, lake.publish(spark, future.result())) for path, future in futures.items()]


def run_timestamp() -> datetime:
    """One timestamp for every table of a run (UTC)."""
    return datetime.now(timezone.utc)


def publish_bronze(source: DataFrame, lake: Lake) -> int:
    """Land the extract unchanged; the count comes from the write itself."""
    missing = [c for c in spec.SOURCE_COLUMNS if c not in source.columns]
    if missing:
        raise ValueError(f"film source lacks columns {missing}")
    return lake.write(extract(source), spec.BRONZE_FILM)


def publish_silver(
    spark: SparkSession, lake: Lake, at: datetime | None = None, environment: str = spec.DEFAULT_ENVIRONMENT
) -> int:
    """Build silver from bronze and publish it if it passes its gate.

    The quarantine of rejected rows comes first: it explains a gate that fails.
    """
    bronze = lake.read(spark, spec.BRONZE_FILM)
    lake.write(rejected_rows(bronze), spec.SILVER_REJECTED)
    return _publish_gated(spark, lake, build_silver(bronze, at, environment), spec.SILVER_FILM)


def _publish_gated(spark: SparkSession, lake: Lake, silver: DataFrame, table: str) -> int:
    """Stage a silver table, gate what was written and publish it."""
    staged = lake.stage(silver, table)
    checks.require(gate_report(spark.read.parquet(staged.folder)), table)
    return lake.publish(spark, staged)


def publish_feed(spark: SparkSession, feed: DataFrame, lake: Lake, at: datetime | None = None) -> Manifest:
    """Land the text feed in bronze, then gate and publish the silver table built from it."""
    landed = lake.write(bronze_feed(feed), spec.BRONZE_FEED)
    silver = build_feed_silver(lake.read(spark, spec.BRONZE_FEED), at or run_timestamp())
    return [(spec.BRONZE_FEED, landed), (spec.SILVER_FEED, _publish_gated(spark, lake, silver, spec.SILVER_FEED))]


def publish_history(spark: SparkSession, films: DataFrame, lake: Lake) -> int:
    """Publish every version of each film, unless there is none or a film has no current one
    or several."""
    staged = lake.stage(versions.film_history(films), spec.SILVER_HISTORY)
    written = spark.read.parquet(staged.folder)
    ended = checks.never("one_current_row", F.col("current") != 1)
    current = written.groupBy("film_id").agg(F.count_if("is_current").alias("current"))
    checks.require(checks.gate_report(current, [checks.not_empty(), ended]), spec.SILVER_HISTORY)
    return lake.publish(spark, staged)


def publish_catalogue(spark: SparkSession, films: DataFrame, feed: DataFrame, lake: Lake) -> int:
    """Merge both sources by newest row and publish the table if it passes silver's gate."""
    return _publish_gated(spark, lake, versions.merged_catalogue(films, feed), spec.SILVER_CATALOGUE)


#: The published reports that the film detail mart joins.
DETAIL_REPORTS = tuple(
    f"gold/analytics/quality/{name}" for name in ("duplicate_film_ids", "film_rate_changes", "same_title_films", "film_source_differences")
)


def publish_detail(spark: SparkSession, films: DataFrame, feed: DataFrame, lake: Lake, at: datetime | None = None) -> Manifest:
    """Land and clean both sources, publish the reports on single films and join them to one
    row for each trusted film. A table that fails stops the run before the mart, which thus
    never joins one of an earlier run."""
    at = at or run_timestamp()
    manifest: Manifest = [(spec.BRONZE_FILM, publish_bronze(films, lake)), (spec.SILVER_FILM, publish_silver(spark, lake, at))]
    manifest += publish_feed(spark, feed, lake, at)
    bronze, silver, of_feed = (lake.read(spark, name) for name in (spec.BRONZE_FILM, spec.SILVER_FILM, spec.SILVER_FEED))
    reports = [duplicate_ids(bronze), versions.rate_changes(films), versions.same_title(silver), versions.silver_differences(silver, of_feed)]
    segments = "gold/star/dim_length_segment"
    tables = {segments: gold.dim_length_segment(trusted_films(silver)), **dict(zip(DETAIL_REPORTS, reports, strict=True))}
    manifest += _publish_all(spark, lake, {path: (lambda df=df, path=path: lake.stage(df, path)) for path, df in tables.items()})
    mart = versions.film_detail(trusted_films(silver), *(lake.read(spark, path) for path in (segments, *DETAIL_REPORTS)))
    staged = lake.stage(mart, spec.FILM_DETAIL)
    known = checks.never("film_id_not_null", F.col("film_id").isNull())
    checks.require(checks.gate_report(spark.read.parquet(staged.folder), [known, checks.unique("film_id")]), spec.FILM_DETAIL)
    return [*manifest, (spec.FILM_DETAIL, lake.publish(spark, staged))]


def _trusted_and_histogram(spark: SparkSession, lake: Lake, silver: str) -> tuple[DataFrame, DataFrame]:
    ensure_checkpoint_dir(spark)
    trusted = trusted_films(lake.read(spark, silver)).select(*gold.COLUMNS).persist()
    return trusted, gold.histogram(trusted).checkpoint(eager=True)


def publish_star(lake: Lake, trusted: DataFrame, histogram: DataFrame, at: datetime) -> Manifest:
    """Write the three dimensions and the fact (independent, so concurrently)."""
    tables = {
        "gold/star/dim_film": gold.dim_film(trusted),
        "gold/star/dim_rating": gold.dim_rating(histogram),
        "gold/star/dim_length_segment": gold.dim_length_segment(histogram),
        "gold/star/fact_film": gold.fact_film(trusted, at),
    }
    steps = {path: (lambda df=df, path=path: lake.stage(df, path)) for path, df in tables.items()}
    return _publish_all(trusted.sparkSession, lake, steps)


def publish_analytics(lake: Lake, histogram: DataFrame, at: datetime) -> Manifest:
    """Write the fifteen analytics tables concurrently, then the mart from the same
    run's figures. The per-rating table and the mart are gated before their writes."""
    mart_path = "gold/analytics/marts/film_overview"

    def step(path: str) -> Callable[[], Staged]:
        def stage() -> Staged:
            table = gold.analytics_table(path, histogram, gold.WEIGHT, at)
            if path == "gold/analytics/aggregations/films_by_rating":
                checks.require(checks.gate_report(table, [checks.not_empty()]), path)
            if path == mart_path:
                checks.require(checks.gate_report(table, gold.mart_gate_checks()), path)
            return lake.stage(table, path)

        return stage

    parts = [path for path in gold.ANALYTICS_BUILDERS if path != mart_path]
    return _publish_all(histogram.sparkSession, lake, {path: step(path) for path in [*parts, mart_path]})


def refresh_gold_tables(
    spark: SparkSession,
    lake: Lake,
    at: datetime | None = None,
    star: bool = True,
    analytics: bool = True,
    silver: str = spec.SILVER_FILM,
) -> Manifest:
    """Rebuild the star schema and/or the analytics tables from a published silver table."""
    at = at or run_timestamp()
    trusted, histogram = _trusted_and_histogram(spark, lake, silver)
    manifest: Manifest = []
    try:
        if star:
            manifest += publish_star(lake, trusted, histogram, at)
        if analytics:
            manifest += publish_analytics(lake, histogram, at)
    finally:
        trusted.unpersist()
    return manifest


def refresh_everything(
    spark: SparkSession,
    source: DataFrame,
    lake: Lake,
    at: datetime | None = None,
    environment: str = spec.DEFAULT_ENVIRONMENT,
) -> Manifest:
    """Source to bronze, silver, star, analytics and mart, stopping at the first failure."""
    ensure_checkpoint_dir(spark)  # a missing setting has to show before any table is touched
    at = at or run_timestamp()
    manifest: Manifest = [(spec.BRONZE_FILM, publish_bronze(source, lake))]
    manifest.append((spec.SILVER_FILM, publish_silver(spark, lake, at, environment)))
    return manifest + refresh_gold_tables(spark, lake, at)


def refresh_both_sources(spark: SparkSession, films: DataFrame, feed: DataFrame, lake: Lake, at: datetime | None = None) -> Manifest:
    """Land the database extract and the text feed, merge them into one catalogue and build all
    gold tables from it, stopping at the first failure. ``films`` has a ``last_update``."""
    ensure_checkpoint_dir(spark)
    at = at or run_timestamp()
    manifest: Manifest = [(spec.BRONZE_FILM, publish_bronze(films, lake)), (spec.BRONZE_FEED, lake.write(bronze_feed(feed), spec.BRONZE_FEED))]
    manifest.append((spec.SILVER_CATALOGUE, publish_catalogue(spark, films, feed, lake)))
    return manifest + refresh_gold_tables(spark, lake, at, silver=spec.SILVER_CATALOGUE)


def manifest_frame(spark: SparkSession, manifest: Manifest) -> DataFrame:
    """The manifest (one row per written table) as a DataFrame."""
    return spark.createDataFrame(manifest, MANIFEST_SCHEMA)


def scratch_lake(spark: SparkSession, environment: str = "dev") -> Lake:
    """A fresh lake in the shared folder, for a run whose tables are only inspected."""
    return Lake(f"{shared_dir(spark)}/strata-lake/{uuid.uuid4().hex}", environment)


def _lake_with_silver(spark: SparkSession, tables_dir: str, at: datetime) -> Lake:
    lake = scratch_lake(spark)
    publish_bronze(film_source(spark, tables_dir), lake)
    publish_silver(spark, lake, at)
    return lake


def refresh_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish silver from the film table, then rebuild the four star tables."""
    at = run_timestamp()
    lake = _lake_with_silver(spark, tables_dir, at)
    return manifest_frame(spark, refresh_gold_tables(spark, lake, at, star=True, analytics=False))


def refresh_analytics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish silver from the film table, then rebuild the analytics tables and mart."""
    at = run_timestamp()
    lake = _lake_with_silver(spark, tables_dir, at)
    return manifest_frame(spark, refresh_gold_tables(spark, lake, at, star=False, analytics=True))


def refresh_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish silver from the film table, then rebuild all twenty gold tables."""
    at = run_timestamp()
    lake = _lake_with_silver(spark, tables_dir, at)
    return manifest_frame(spark, refresh_gold_tables(spark, lake, at))


def refresh_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full run from the film table to all 22 published tables in a fresh lake."""
    lake = scratch_lake(spark)
    return manifest_frame(spark, refresh_everything(spark, film_source(spark, tables_dir), lake))


def refresh_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full run of the text feed in a fresh lake: bronze, then gated silver."""
    feed = film_feed(spark, tables_dir)
    return manifest_frame(spark, publish_feed(spark, feed, scratch_lake(spark)))


def film_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each film with its time span, as published in a fresh lake."""
    lake = scratch_lake(spark)
    publish_history(spark, film_versions(spark, tables_dir), lake)
    return lake.read(spark, spec.SILVER_HISTORY)


def merged_film_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest row of each film from both sources, as published in a fresh lake."""
    lake = scratch_lake(spark)
    publish_catalogue(spark, film_versions(spark, tables_dir), film_feed(spark, tables_dir), lake)
    return lake.read(spark, spec.SILVER_CATALOGUE)


def film_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for each trusted film with what the reports say of it, as published in a fresh lake."""
    lake = scratch_lake(spark)
    publish_detail(spark, film_versions(spark, tables_dir), film_feed(spark, tables_dir), lake)
    return lake.read(spark, spec.FILM_DETAIL)


def refresh_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full run of both film sources to all 23 published tables in a fresh lake."""
    films, feed = film_versions(spark, tables_dir), film_feed(spark, tables_dir)
    return manifest_frame(spark, refresh_both_sources(spark, films, feed, scratch_lake(spark)))
