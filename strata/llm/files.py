"""Binary files written and read by Spark, on any store that Spark can reach.

Spark's text writer puts the bytes of a row and a separator into a file as they are. With
one row for each file, and a separator that the format ends with anyway, it writes binary
files; nothing passes through a local folder or the driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from strata.session import shared_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path of its own for this run in the folder that the cluster shares."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def write_files(df: DataFrame, folder: str, end: bytes) -> None:
    """Write each row of the only column (binary) as a file, followed by ``end``."""
    (column,) = df.columns
    writer = df.selectExpr(f"CAST(`{column}` AS STRING) AS value").write.option("maxRecordsPerFile", 1)
    writer.options(encoding="ISO-8859-1", lineSep=end.decode("ISO-8859-1")).text(folder)


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files of a folder: ``path`` and ``content``."""
    return spark.read.format("binaryFile").load(folder).where("length > 0").select("path", "content")
