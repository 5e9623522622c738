"""Folders whose current version is named by a mark, on any store that Spark can write to.

A mark is an empty file ``_current-{number}-{version}``; the highest number counts. A store
makes such a file in one step, so a folder never stands between two versions.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

_MARK = "_current-"


def _open(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    store, place = _open(spark, path)
    return store.exists(place)


def children(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, sorted; a missing folder raises."""
    store, place = _open(spark, path)
    return sorted(status.getPath().getName() for status in store.listStatus(place))


def _marks(spark: SparkSession, folder: str) -> list[tuple[int, str]]:
    names = children(spark, folder) if exists(spark, folder) else []
    marks = [name.removeprefix(_MARK).split("-") for name in names if name.startswith(_MARK)]
    return [(int(number), version) for number, version in marks]


def current(spark: SparkSession, folder: str) -> str | None:
    """The current version of a folder, or None if it has none."""
    return max(_marks(spark, folder), default=(0, None))[1]


def make_current(spark: SparkSession, folder: str, version: str) -> None:
    """Name the current version, a word without hyphens. A folder has one writer at a time."""
    number = max(_marks(spark, folder), default=(0, ""))[0] + 1
    store, place = _open(spark, f"{folder}/{_MARK}{number:012d}-{version}")
    if not store.createNewFile(place):
        raise FileExistsError(str(place))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that does not exist yet."""
    store, place = _open(spark, path)
    stream = store.create(place, False)
    stream.write(bytearray(text.encode()))
    stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """A small file's whole text."""
    store, place = _open(spark, path)
    stream = store.open(place)
    text = bytes(stream.readAllBytes()).decode()
    stream.close()
    return text
