"""Streaming silver: any batch split and order gives batch silver; restarts resume."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from strata.jobs import stream
from strata.jobs.inputs import film_source
from strata.plans import gold, silver
from strata.streaming.silver_upsert import SilverUpsert, film_stream, start
from tests.film_rows import film_rows

SILVER_VALUES = ["film_id", "title", "release_year", "rating", "rental_rate", "length", "has_quality_issues"]


def _split_source(spark, tables_dir, folder, parts, seed):
    """Write the film table as several files, rows shuffled across them."""
    rows = film_source(spark, tables_dir).withColumn("_part", (F.rand(seed) * parts).cast("int"))
    for p in range(parts):
        rows.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part-{p}")


def _stream_files(spark, folder, upsert, checkpoint):
    query = start(film_stream(spark, folder, files_per_batch=1).where(F.lit(True)), upsert, checkpoint)
    query.awaitTermination()
    assert query.exception() is None


def test_split_stream_equals_batch_and_restart_is_idempotent(spark, data_root, scratch):
    tables_dir = f"{data_root}/odd"
    incoming = f"{scratch}/incoming"
    _split_source(spark, tables_dir, incoming, parts=3, seed=7)
    upsert = SilverUpsert(f"{scratch}/log")
    spark.conf.set("spark.sql.streaming.fileSource.cleaner.numThreads", "1")

    # The first two parts arrive, then the stream stops; the third arrives later.
    staged = f"{scratch}/landing"
    Path(staged).mkdir()
    for p in (0, 1):
        for f in Path(f"{incoming}/part-{p}").glob("*.parquet"):
            (Path(staged) / f"p{p}-{f.name}").write_bytes(f.read_bytes())
    _stream_files(spark, staged, upsert, f"{scratch}/checkpoint")
    for f in Path(f"{incoming}/part-2").glob("*.parquet"):
        (Path(staged) / f"p2-{f.name}").write_bytes(f.read_bytes())
    _stream_files(spark, staged, upsert, f"{scratch}/checkpoint")
    # A restart with nothing new changes nothing.
    _stream_files(spark, staged, upsert, f"{scratch}/checkpoint")

    streamed = upsert.current(spark).select(*SILVER_VALUES)
    batch = silver.build_silver(film_source(spark, tables_dir)).select(*SILVER_VALUES)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0

    figures = gold.films_by_rating(silver.trusted_films(upsert.current(spark)))
    expected = gold.films_by_rating(silver.trusted_films(silver.build_silver(film_source(spark, tables_dir))))
    got = {r.rating: (r.films_per_rating, round(r.avg_length, 9)) for r in figures.collect()}
    want = {r.rating: (r.films_per_rating, round(r.avg_length, 9)) for r in expected.collect()}
    assert got == want


def test_replayed_batch_replaces_its_output(spark, data_root, scratch):
    upsert = SilverUpsert(f"{scratch}/log")
    batch = film_source(spark, f"{data_root}/sf0.001")
    upsert.write_batch(batch, 0)
    upsert.write_batch(batch, 0)
    assert upsert.rows(spark).count() == silver.deduplicated(batch).count()


def test_a_missing_table_is_an_error(spark, scratch):
    with pytest.raises(Exception, match="never-written"):
        SilverUpsert(f"{scratch}/never-written").current(spark)


def test_a_folder_of_files_streams_like_one_file(spark, data_root, scratch):
    film_source(spark, f"{data_root}/odd").repartition(3).write.parquet(f"{scratch}/film.parquet")
    found = stream.silver_film_stream(spark, scratch).select(*SILVER_VALUES)
    expected = silver.build_silver(film_source(spark, f"{data_root}/odd")).select(*SILVER_VALUES)
    assert found.count() == expected.count() > 0 and found.exceptAll(expected).count() == 0


def test_a_small_batch_leaves_other_buckets_as_they_were(spark, data_root, scratch):
    upsert, source = SilverUpsert(f"{scratch}/table", buckets=8), film_source(spark, f"{data_root}/odd")
    upsert.write_batch(source.where("film_id IS NULL OR film_id <> 3"), 0)
    files = {path: path.stat().st_mtime_ns for path in Path(upsert.store).rglob("*.parquet")}
    before = set(upsert.rows(spark).inputFiles())
    film = film_rows(spark, [(3, " A new film", 2001, 1.99, 90, "PG")])
    upsert.write_batch(film, 1)
    after = set(upsert.rows(spark).inputFiles())
    assert len(before) == 8 and len(before - after) == len(after - before) == 1
    assert {path: path.stat().st_mtime_ns for path in files} == files
    expected = silver.build_silver(source.where("film_id IS NULL OR film_id <> 3").unionByName(film)).select(*SILVER_VALUES)
    found = upsert.current(spark).select(*SILVER_VALUES)
    assert found.count() == expected.count() and found.exceptAll(expected).count() == 0
    with pytest.raises(ValueError, match="8 buckets"):
        SilverUpsert(upsert.store, buckets=9).rows(spark)


def test_a_stream_of_rejected_rows_gives_an_empty_table(spark, scratch):
    upsert = SilverUpsert(f"{scratch}/table")
    upsert.write_batch(film_rows(spark, [(0, "x", 2000, 1.0, 60, "PG")]), 0)
    assert upsert.current(spark).count() == 0
