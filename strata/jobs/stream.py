"""Streaming jobs: silver and per-rating figures kept current from the film source."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from strata.jobs.refresh import scratch_lake
from strata.plans import film as spec
from strata.plans import gold
from strata.plans.silver import trusted_films
from strata.session import shared_dir
from strata.streaming.silver_upsert import SilverUpsert, film_stream, start


def run_film_stream(spark: SparkSession, tables_dir: str, run_folder: str | None = None) -> SilverUpsert:
    """Stream every film file in ``tables_dir`` into a table kept by film id and wait for it.

    ``run_folder`` (in the shared folder) holds the table and the stream checkpoint;
    running again with the same folder resumes from the saved progress.
    """
    folder = run_folder or f"{shared_dir(spark)}/strata-stream/{uuid.uuid4().hex}"
    source = f"{tables_dir.rstrip('/')}/film.parque[t]"  # as a pattern, it takes one file as well as a folder of part files
    upsert = SilverUpsert(f"{folder}/silver_film", source)
    query = start(film_stream(spark, source), upsert, f"{folder}/_checkpoint")
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return upsert


def silver_film_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver film table maintained from the film source read as a stream, as published."""
    lake = scratch_lake(spark)
    run_film_stream(spark, tables_dir).publish(spark, lake)
    return lake.read(spark, spec.SILVER_FILM)


def films_by_rating_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-rating films, mean rate and mean length over the streamed silver table."""
    trusted = trusted_films(run_film_stream(spark, tables_dir).current(spark))
    return gold.films_by_rating(trusted)
