"""Sources: declared schemas, the lake, and JDBC extracts (embedded Derby in the JVM)."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from strata.jobs.inputs import film_feed, film_source
from strata.jobs.silver import bronze_film_extract, silver_film
from strata.jobs.stream import silver_film_stream
from strata.plans import film as spec
from strata.plans.silver import extract
from strata.sources.jdbc import JdbcConnection, JdbcPartitioning, read_jdbc
from strata.sources.tables import SchemaMismatch, read_declared


def test_declared_schema_reads_only_declared_columns(spark, data_root):
    df = film_source(spark, f"{data_root}/sf0.001")
    assert df.schema == spec.SOURCE_SCHEMA


def test_mismatched_input_is_refused(spark, data_root):
    with pytest.raises(SchemaMismatch):
        read_declared(spark, f"{data_root}/sf0.001/film.parquet", spec.FEED_SCHEMA, exact=True)
    with pytest.raises(SchemaMismatch):
        read_declared(spark, f"{data_root}/sf0.001/languages.parquet", spec.SOURCE_SCHEMA)
    assert film_feed(spark, f"{data_root}/sf0.001").columns == spec.FEED_SCHEMA.fieldNames()


def test_one_file_without_a_column_is_refused(spark, data_root, tmp_path):
    films = spark.read.parquet(f"{data_root}/sf0.001/film.parquet")
    folder = f"{tmp_path}/all tables/film.parquet"
    films.write.parquet(folder)
    without_value = films.limit(1).withColumn("length", F.lit(None).cast(films.schema["length"].dataType))
    without_value.write.mode("append").parquet(folder)
    assert bronze_film_extract(spark, f"{tmp_path}/all tables").count() == films.count() + 1
    films.drop("length").write.mode("append").parquet(folder)
    for job in (bronze_film_extract, silver_film, silver_film_stream):
        with pytest.raises(Exception, match="length"):
            job(spark, f"{tmp_path}/all tables")


def test_one_feed_file_without_a_column_is_refused(spark, data_root, tmp_path):
    lines = spark.read.parquet(f"{data_root}/sf0.001/film_feed.parquet")
    lines.write.parquet(f"{tmp_path}/film_feed.parquet")
    assert film_feed(spark, str(tmp_path)).count() == lines.count()
    lines.drop("length").write.mode("append").parquet(f"{tmp_path}/film_feed.parquet")
    with pytest.raises(SchemaMismatch, match="length"):
        film_feed(spark, str(tmp_path))


def test_jdbc_refuses_missing_settings(spark):
    with pytest.raises(ValueError):
        read_jdbc(spark, None, "film", ["film_id"])
    with pytest.raises(ValueError):
        read_jdbc(spark, JdbcConnection("jdbc:derby:memory:x"), "", ["film_id"])
    with pytest.raises(ValueError):
        read_jdbc(spark, JdbcConnection("jdbc:derby:memory:x"), "film", [])


def test_jdbc_extract_round_trip(spark, data_root):
    # An in-memory Derby database lives inside the JVM: no server and no port.
    url = f"jdbc:derby:memory:strata{uuid.uuid4().hex[:8]};create=true"
    source = extract(film_source(spark, f"{data_root}/sf0.001"))
    seeded = source.selectExpr(
        "film_id AS FILM_ID", "title AS TITLE", "release_year AS RELEASE_YEAR",
        "cast(language_id as int) AS LANGUAGE_ID", "rental_rate AS RENTAL_RATE",
        "cast(length as int) AS LENGTH", "rating AS RATING",
    )
    seeded.write.format("jdbc").option("url", url).option("dbtable", "film").mode("overwrite").save()
    columns = list(spec.SOURCE_COLUMNS)
    whole = read_jdbc(spark, JdbcConnection(url), "film", columns)
    parts = read_jdbc(spark, JdbcConnection(url), "film", columns, JdbcPartitioning("film_id", 0, 10_000, 4))
    assert parts.rdd.getNumPartitions() == 4
    assert whole.columns == columns
    expected = sorted(map(tuple, seeded.collect()), key=repr)
    assert sorted(map(tuple, whole.collect()), key=repr) == expected
    assert sorted(map(tuple, parts.collect()), key=repr) == expected
