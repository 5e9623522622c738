"""Reading Parquet tables with a declared schema.

Declaring the schema keeps drift out: a file whose columns are missing or typed
differently fails at the boundary instead of leaking into later layers. Only the
declared columns are read, so the scan is pruned to them.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

FOOTERS_AT_ONCE = 16


class SchemaMismatch(ValueError):
    """The input's columns differ from the declared schema."""


def _signature(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def _check(path: str, found: StructType, schema: StructType) -> None:
    have = dict(_signature(found))
    wrong = [(n, t, have.get(n)) for n, t in _signature(schema) if have.get(n) != t]
    if wrong:
        raise SchemaMismatch(f"{path}: declared columns missing or retyped: {wrong}")


def check_files(spark: SparkSession, files: Iterable[str], schema: StructType, exact: bool = False) -> None:
    """Refuse a table if any of its files lacks a declared column or has it in another type;
    with ``exact``, also if the file has others or another order.

    Spark would read a missing column as NULL. Only the files' footers are read, each by a
    short Spark job, some at a time.
    """

    def check(file: str) -> None:
        found = spark.read.parquet(unquote(file)).schema
        if exact and _signature(found) != _signature(schema):
            raise SchemaMismatch(f"{file}: columns {_signature(found)} differ from {_signature(schema)}")
        _check(file, found, schema)

    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        for _ in pool.map(check, files):
            pass


def read_declared(spark: SparkSession, path: str, schema: StructType, exact: bool = False) -> DataFrame:
    """The declared columns of ``path``, whose files are first held to ``check_files``; without
    ``exact``, other columns are left unread."""
    rows = spark.read.schema(schema).parquet(path)
    files = rows.inputFiles()
    if not files:
        raise SchemaMismatch(f"{path}: there are no files")
    check_files(spark, files, schema, exact)
    return rows


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table inside a folder of ``name.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
