"""Keeping silver current from the film source read as a stream.

The table is split into buckets by film id. Each micro-batch is reduced to one candidate row
per film id, and only the buckets that it touches are written anew, each as the survivors of
its old rows and the candidates; the other buckets keep their files. A manifest says where
each bucket's newest rows are, and becomes current in one step.

The survivor of a film is a minimum, so merging a batch twice changes nothing: a batch
replayed after a failure or restart (from the stream's checkpoint) never doubles rows, and a
film whose winning row changes as rows arrive keeps only the final winner, whatever the
arrival order or batch split.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, IntegerType, ShortType, StringType, StructField, StructType

from strata.plans import film as spec
from strata.plans.silver import extract, finish_silver, prepare, survivors, valid_rows
from strata.sources import storage
from strata.sources.lake import Lake
from strata.sources.tables import check_files

# Candidate rows as stored in the buckets: prepared rows in source column order.
CANDIDATE_SCHEMA = StructType(
    [
        StructField("film_id", IntegerType()),
        StructField("title", StringType()),
        StructField("release_year", IntegerType()),
        StructField("language_id", ShortType()),
        StructField("rental_rate", DoubleType()),
        StructField("length", IntegerType()),
        StructField("rating", StringType()),
    ]
)


@dataclass(frozen=True)
class SilverUpsert:
    """Silver candidates under ``store`` (a shared folder) in ``buckets``, whose number stays
    as it was first. With ``source``, the path that the stream reads, a batch with a file that
    lacks a column is refused."""

    store: str
    source: str | None = None
    buckets: int = 32
    _checked: set[str] = field(default_factory=set, compare=False, repr=False)

    def candidates(self, batch: DataFrame) -> DataFrame:
        """The batch's rule-passing rows reduced to one candidate per film id."""
        return survivors(valid_rows(prepare(extract(batch))))

    def bucket(self) -> Column:
        """The number of the bucket that holds a film id."""
        return F.pmod(F.xxhash64("film_id"), F.lit(self.buckets)).cast("int")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` sink: merge the batch into the buckets that it touches."""
        spark = batch.sparkSession
        if self.source:
            new = set(spark.read.schema(spec.SOURCE_SCHEMA).parquet(self.source).inputFiles()) - self._checked
            check_files(spark, new, spec.SOURCE_SCHEMA)
            self._checked.update(new)
        bucket = self.bucket()
        arrived, places = self.candidates(batch).persist(), self.places(spark)
        try:
            touched = [row.bucket for row in arrived.select(bucket.alias("bucket")).distinct().collect()]
            version = uuid.uuid4().hex
            if touched:
                rows = arrived.unionByName(self.read(spark, [places[b] for b in touched if b in places]))
                merged = survivors(rows).withColumn("bucket", bucket).repartition("bucket")
                merged.write.partitionBy("bucket").parquet(f"{self.store}/{version}")
        finally:
            arrived.unpersist()
        places |= {b: f"{version}/bucket={b}" for b in touched}
        storage.write_text(spark, f"{self.store}/manifest_{version}.json", json.dumps({"buckets": self.buckets, "places": places}))
        storage.make_current(spark, self.store, version)

    def places(self, spark: SparkSession) -> dict[int, str]:
        """The folder in ``store`` of each bucket that has rows."""
        version = storage.current(spark, self.store)
        if version is None:
            return {}
        manifest = json.loads(storage.read_text(spark, f"{self.store}/manifest_{version}.json"))
        if manifest["buckets"] != self.buckets:
            raise ValueError(f"{self.store} has {manifest['buckets']} buckets, not {self.buckets}")
        return {int(b): place for b, place in manifest["places"].items()}

    def read(self, spark: SparkSession, places: Iterable[str]) -> DataFrame:
        """The winning rows in some of the ``places``."""
        folders = [f"{self.store}/{place}" for place in places]
        return spark.read.schema(CANDIDATE_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], CANDIDATE_SCHEMA)

    def rows(self, spark: SparkSession) -> DataFrame:
        """The winning row of each film so far; a store without any batch raises."""
        if storage.current(spark, self.store) is None:
            raise FileNotFoundError(f"{self.store} has no batch yet")
        return self.read(spark, self.places(spark).values())

    def current(
        self, spark: SparkSession, at: datetime | None = None, environment: str = spec.DEFAULT_ENVIRONMENT
    ) -> DataFrame:
        """The silver table as of the last completed batch."""
        return finish_silver(self.rows(spark), at, environment)

    def publish(
        self, spark: SparkSession, lake: Lake, at: datetime | None = None, environment: str = spec.DEFAULT_ENVIRONMENT
    ) -> int:
        """Publish the table as of the last completed batch as the lake's silver table."""
        return lake.write(self.current(spark, at, environment), spec.SILVER_FILM)


def start(
    source: DataFrame,
    upsert: SilverUpsert,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream into the buckets. With ``available_now`` it processes what
    has arrived and stops; otherwise it runs on ``processing_time`` triggers."""
    writer = source.writeStream.foreachBatch(upsert.write_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def film_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The film source as a stream of Parquet files arriving at ``path``, a folder or a
    pattern. By default a batch takes all files that have arrived."""
    reader = spark.readStream.schema(spec.SOURCE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
