"""The Lake: layered Parquet tables under ``{root}/{environment}/{layer}/{name}``.

A table's folder holds one folder for each version that was written, and marks that say
which is current. Publishing a version means making one such mark. No data is moved, which on object stores
would copy it, and a run that ends at any point leaves the table as it was or as it should
be. Each version is complete, so a rerun never adds rows. Older versions stay for readers
that have begun on them, and can be removed by the owner.

A table can also be published in named parts, each a folder of its own. Its versions then only
list the parts, so adding or replacing one leaves the files of the others as they are.

A version can be gated before it is published. Row counts come from an ``Observation`` on
the write itself, so publishing reads its input once. A table has one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.sources import storage

_TABLE_PATH_PARTS = 2
#: In the folder of a version: which folders are its parts.
_PARTS = "_parts.json"


@dataclass(frozen=True)
class Staged:
    """A table that is written but not yet published."""

    table: str
    folder: str
    rows: int


@dataclass(frozen=True)
class Lake:
    """A storage root and an environment name (``dev``, ``prod``...)."""

    root: str
    environment: str = "dev"

    def __post_init__(self):
        if not self.root:
            raise ValueError("a lake needs a storage root")
        if not self.environment or "/" in self.environment:
            raise ValueError("the environment must be a plain, non-empty name")

    def path(self, table: str) -> str:
        """Location of a table given as ``layer/.../name`` (e.g. ``gold/star/fact_film``)."""
        parts = [p for p in table.split("/") if p]
        if len(parts) < _TABLE_PATH_PARTS:
            raise ValueError(f"table {table!r} must be written as layer/name")
        return "/".join([self.root.rstrip("/"), self.environment, *parts])

    def location(self, spark: SparkSession, table: str) -> str:
        """The folder of the current version, for other readers; a missing table raises. Of a
        table in parts it holds only their list, so such readers need the folders of ``parts``."""
        path = self.path(table)
        version = storage.current(spark, path)
        if version is None:
            raise FileNotFoundError(f"{path} has no published version")
        return f"{path}/{version}"

    def parts(self, spark: SparkSession, table: str) -> dict[str, str]:
        """The folders of a published table by the names of its parts. A table written as a
        whole is one part without a name; a table that was never published has none."""
        if storage.current(spark, self.path(table)) is None:
            return {}
        folder = self.location(spark, table)
        listed = f"{folder}/{_PARTS}"
        if not storage.exists(spark, listed):
            return {"": folder}
        return {name: f"{self.path(table)}/{place}" for name, place in json.loads(storage.read_text(spark, listed)).items()}

    def publish_parts(self, spark: SparkSession, table: str, parts: Mapping[str, str]) -> None:
        """Make the given folders, staged or published before, the whole of ``table``."""
        path, version = self.path(table), uuid.uuid4().hex
        places = {name: folder.removeprefix(f"{path}/") for name, folder in parts.items()}
        storage.write_text(spark, f"{path}/{version}/{_PARTS}", json.dumps(places))
        storage.make_current(spark, path, version)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a published table; a missing table raises."""
        folders = list(self.parts(spark, table).values()) or [self.location(spark, table)]
        return spark.read.parquet(*folders)

    def stage(self, df: DataFrame, table: str, by: Sequence[str] = ()) -> Staged:
        """Write ``df`` as a version of ``table`` that is not current yet, with a folder below
        it for each value of the columns ``by``."""
        folder = f"{self.path(table)}/{uuid.uuid4().hex}"
        observation = Observation(f"write:{table}")
        observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
        observed.write.partitionBy(*by).parquet(folder)
        return Staged(table, folder, int(observation.get["rows"]))

    def publish(self, spark: SparkSession, staged: Staged) -> int:
        """Make a staged version the current one; return its rows."""
        storage.make_current(spark, self.path(staged.table), staged.folder.rsplit("/", 1)[1])
        return staged.rows

    def write(self, df: DataFrame, table: str) -> int:
        """Replace a table with ``df`` and return the number of rows written."""
        return self.publish(df.sparkSession, self.stage(df, table))
