"""Small helpers for operators that work on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_parts(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, where a row's results are large."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    """``batch`` with one more column."""
    return pa.RecordBatch.from_arrays([*batch.columns, values], names=[*batch.schema.names, name])


def texts(batch: pa.RecordBatch, name: str):
    """The strings of a column, one at a time, NULL as the empty string."""
    for value in batch.column(name):
        yield value.as_py() or ""


def lists_from_bytes(values: list[bytes]) -> pa.Array:
    """Little-endian unsigned 32-bit ids, given as bytes per row, as an array<int> column."""
    ids = pa.py_buffer(b"".join(values))
    offsets = [0]
    for value in values:
        offsets.append(offsets[-1] + len(value) // 4)
    flat = pa.Array.from_buffers(pa.int32(), offsets[-1], [None, ids])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)


def numbered(df: DataFrame, *used: str) -> DataFrame:
    """The columns ``used`` under their names and all others under numbers, so that a column
    which is added can't clash with them."""
    return df.select(*used, *[F.col(f"`{c}`").alias(f"column_{i}") for i, c in enumerate(df.columns) if c not in used])


def named(df: DataFrame, columns: list[str], *used: str) -> DataFrame:
    """Undo ``numbered`` for a frame that had these ``columns``; added ones are dropped."""
    return df.select(*[F.col(c if c in used else f"column_{i}").alias(c) for i, c in enumerate(columns)])


def free_name(df: DataFrame, name: str) -> str:
    """``name`` for a helper column, with more underscores before it if ``df`` has such a column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
