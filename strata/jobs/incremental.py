"""Loading only the film rows that changed since the last load.

Each load lands its rows as one part of the bronze table, merges them into the winning rows
kept in buckets by film id, and replaces the parts of the silver table whose buckets they
touched. The time up to which rows were loaded is remembered last. A load that ended early is
simply run again: it replaces its own part of bronze, and merging rows twice changes nothing.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.jobs.inputs import film_versions
from strata.jobs.refresh import run_timestamp, scratch_lake
from strata.operators import checks
from strata.plans import film as spec
from strata.plans.silver import extract, finish_silver, gate_report
from strata.plans.versions import VALUES, dated_rows
from strata.sources import storage
from strata.sources.lake import Lake
from strata.streaming.silver_upsert import SilverUpsert

#: How a time is written in the names of marks and parts.
_NAME = "%Y%m%dT%H%M%S%f"
CHANGES_SCHEMA = "film_id int, change string, title string, release_year int, rating string, rental_rate double, length int"


def loaded_until(spark: SparkSession, lake: Lake) -> datetime | None:
    """The UTC time before which all source rows are loaded; None if the bronze table was not
    made by loads of changed rows, or was replaced by a full extract since."""
    if "" in lake.parts(spark, spec.BRONZE_FILM):
        return None
    name = storage.current(spark, lake.path(spec.LOADED))
    return name and datetime.strptime(name, _NAME)


def _utc(time: datetime) -> Column:
    return F.lit(time.isoformat(" ")).cast("timestamp_ntz")


def load_changes(
    spark: SparkSession, films: DataFrame, lake: Lake, until: datetime | None = None, environment: str = spec.DEFAULT_ENVIRONMENT
) -> DataFrame:
    """Load the rows of ``films`` last updated since the last load and before ``until`` (a UTC
    time without zone; by default all), and return the films whose silver values changed.

    The first load, and one after a full extract, takes all rows. Rows that reach the source
    after a load with an older ``last_update`` than its newest row are not seen by later ones.
    """
    since = loaded_until(spark, lake)
    rows = films if since is None else films.where(F.col("last_update") >= _utc(since))
    rows = rows if until is None else rows.where(F.col("last_update") < _utc(until))
    seen = Observation()
    newest = F.max("last_update").cast("string").alias("newest")
    landed = lake.stage(extract(rows.observe(seen, newest)), spec.BRONZE_FILM)
    kept = {} if since is None else lake.parts(spark, spec.BRONZE_FILM)
    lake.publish_parts(spark, spec.BRONZE_FILM, kept | {f"{since:{_NAME}}" if since else "first": landed.folder})

    winners = SilverUpsert(lake.path(spec.SILVER_WINNERS))
    winners.write_batch(spark.read.parquet(landed.folder), 0)
    changes = _publish_touched(spark, lake, winners, environment)

    reached = until or (seen.get["newest"] and datetime.fromisoformat(seen.get["newest"]) + timedelta(microseconds=1)) or since
    if reached:
        storage.make_current(spark, lake.path(spec.LOADED), f"{reached:{_NAME}}")
    return changes


def _publish_touched(spark: SparkSession, lake: Lake, winners: SilverUpsert, environment: str) -> DataFrame:
    """Replace the parts of silver whose winning rows were written anew, if they pass the gate.
    A part is named by the place of its winning rows."""
    places, published = winners.places(spark), lake.parts(spark, spec.SILVER_FILM)
    touched = {bucket: place for bucket, place in places.items() if place not in published}
    if places and not touched:
        return spark.createDataFrame([], CHANGES_SCHEMA)
    silver = finish_silver(winners.read(spark, touched.values()), run_timestamp(), environment)
    staged = lake.stage(silver.withColumn("bucket", winners.bucket()).repartition("bucket"), spec.SILVER_FILM, ["bucket"])
    new = {place: f"{staged.folder}/bucket={bucket}" for bucket, place in touched.items()}
    read = spark.read.schema(spec.SILVER_SCHEMA)
    written = read.parquet(*new.values()) if new else spark.createDataFrame([], spec.SILVER_SCHEMA)
    checks.require(gate_report(written), spec.SILVER_FILM)

    replaced = [folder for place, folder in published.items() if place not in places.values()]
    before = read.parquet(*replaced) if replaced else spark.createDataFrame([], spec.SILVER_SCHEMA)
    before = before.select("film_id", F.struct(*VALUES).alias("before"))
    kept = {place: folder for place, folder in published.items() if place in places.values()}
    lake.publish_parts(spark, spec.SILVER_FILM, kept | new)

    both = written.select("film_id", *VALUES).join(before, "film_id", "left")
    changed = both.where(~F.struct(*VALUES).eqNullSafe(F.col("before")))
    return changed.select("film_id", F.when(F.col("before").isNull(), "inserted").otherwise("updated").alias("change"), *VALUES)


#: Films last updated before this UTC time are in place before the load that is reported.
CUT_OFF = datetime(2026, 1, 1)


def incremental_film_load(spark: SparkSession, tables_dir: str, cut_off: datetime = CUT_OFF) -> DataFrame:
    """The films that change when the rows since ``cut_off`` are loaded into a fresh lake that
    holds all earlier ones."""
    films, lake = film_versions(spark, tables_dir), scratch_lake(spark)
    if not dated_rows(films.where(F.col("last_update") < _utc(cut_off))).isEmpty():
        load_changes(spark, films, lake, until=cut_off)
    return load_changes(spark, films, lake)
