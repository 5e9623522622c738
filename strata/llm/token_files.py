"""Token ids in compact binary files that allow reading any range.

Ids are stored in blocks by patched frame of reference: a block keeps its minimum, packs
the differences at a bit width that fits most of them, and lists the few larger ones as
exceptions. An index holds where each block starts. A file holds whole documents in
ascending order of their key:

    counts of documents, ids and blocks      3 unsigned 64-bit numbers
    document keys, then ids per document     signed, unsigned 64 bit
    block starts                             unsigned 64 bit, from the end of this index
    blocks                                   see ``pack_block``
    the four bytes PFOR
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.columns import texts
from strata.llm.files import read_files, write_files
from strata.llm.words import library_encoder
from strata.session import ensure_checkpoint_dir

END = b"PFOR"
#: Ids in a block; a multiple of 8.
BLOCK = 4096
#: Share of a block's ids that its bit width has to fit.
FITTING = 0.97
#: Ids after which a file is closed.
FILE_IDS = 2_000_000
#: Files up to which their starts are sent to every task; beyond, ids are shuffled to them.
FEW_FILES = 100_000
_HEAD = np.dtype([("minimum", "<u4"), ("count", "<u2"), ("exceptions", "<u2"), ("width", "<u2")])


def pack_bits(values: np.ndarray, width: int) -> bytes:
    """Numbers below 2**width, eight of them in ``width`` bytes, lowest bits first."""
    lanes = np.zeros(-(-len(values) // 8) * 8, "<u8")
    lanes[: len(values)] = values
    lanes = lanes.reshape(-1, 8)
    out = np.zeros((len(lanes), width), np.uint8)
    for lane in range(8):
        byte, bit = divmod(lane * width, 8)
        shifted = lanes[:, lane] << np.uint64(bit)
        for i in range(-(-(width + bit) // 8)):
            out[:, byte + i] |= (shifted >> np.uint64(8 * i)).astype(np.uint8)
    return out.tobytes()


def unpack_bits(data: bytes, width: int, count: int) -> np.ndarray:
    """The first ``count`` numbers that ``pack_bits`` wrote."""
    if not width:
        return np.zeros(count, "<u8")
    packed = np.frombuffer(data, np.uint8).reshape(-1, width)
    lanes = np.zeros((len(packed), 8), "<u8")
    for lane in range(8):
        byte, bit = divmod(lane * width, 8)
        for i in range(-(-(width + bit) // 8)):
            lanes[:, lane] |= packed[:, byte + i].astype("<u8") << np.uint64(8 * i)
        lanes[:, lane] >>= np.uint64(bit)
    return lanes.reshape(-1)[:count] & np.uint64((1 << width) - 1)


def pack_block(ids: np.ndarray) -> bytes:
    """Head (minimum, count, exceptions, width), packed differences with 0 in place of the
    exceptions, then positions (16 bit) and differences (32 bit) of the exceptions."""
    least = ids.min()
    above = ids - least
    fitting = int(len(above) * FITTING)
    width = int(np.partition(above, fitting)[fitting]).bit_length()
    large = np.flatnonzero(above >> np.uint64(width))
    head = np.array([(least, len(ids), len(large), width)], _HEAD).tobytes()
    patches = large.astype("<u2").tobytes() + above[large].astype("<u4").tobytes()
    above[large] = 0
    return head + pack_bits(above, width) + patches


def unpack_block(data: bytes) -> np.ndarray:
    """The ids of a block."""
    head = np.frombuffer(data, _HEAD, 1)[0]
    count, large, width = int(head["count"]), int(head["exceptions"]), int(head["width"])
    patches = _HEAD.itemsize + -(-count // 8) * width
    ids = unpack_bits(data[_HEAD.itemsize : patches], width, count)
    at = np.frombuffer(data, "<u2", large, patches)
    ids[at] = np.frombuffer(data, "<u4", large, patches + 2 * large)
    return (ids + np.uint64(head["minimum"])).astype("<u4")


def pack_file(keys: list[int], ids: list[bytes]) -> bytes:
    """A file without its end mark."""
    flat = np.frombuffer(b"".join(ids), "<u4").astype("<u8")
    blocks = [pack_block(flat[i : i + BLOCK]) for i in range(0, len(flat), BLOCK)]
    starts = np.cumsum([0, *map(len, blocks)])[:-1]
    counts = [len(keys), len(flat), len(blocks)]
    index = [np.array(keys, "<i8"), np.array([len(x) // 4 for x in ids], "<u8"), starts.astype("<u8")]
    return b"".join([np.array(counts, "<u8").tobytes(), *(part.tobytes() for part in index), *blocks])


class TokenFile:
    """Random access to the bytes of a file."""

    def __init__(self, data: bytes):
        if data[-4:] != END:
            raise ValueError("not a token file, or cut short")
        documents, self.n_ids, blocks = map(int, np.frombuffer(data, "<u8", 3))
        self.keys = np.frombuffer(data, "<i8", documents, 24)
        self.lengths = np.frombuffer(data, "<u8", documents, 24 + 8 * documents).astype("i8")
        first = 24 + 16 * documents + 8 * blocks
        starts = np.frombuffer(data, "<u8", blocks, 24 + 16 * documents).astype("i8") + first
        self._data, self._cuts = data, [*starts.tolist(), len(data) - 4]

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to before ``stop``, unpacking only their blocks."""
        first, last = start // BLOCK, -(-stop // BLOCK)
        blocks = [unpack_block(self._data[self._cuts[i] : self._cuts[i + 1]]) for i in range(first, last)]
        return np.concatenate([*blocks, np.empty(0, "<u4")])[start - first * BLOCK : stop - first * BLOCK]


def write_tokens(df: DataFrame, folder: str, tokenizer_path: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode whole texts (NULL: empty), add ``end_id`` to each and write the files in
    ascending order of the integer ``key``. Repeated keys are written as often as they
    come; an empty table gives an empty folder."""

    def pack(batches):
        encoder, keys, ids, size = library_encoder(tokenizer_path), [], [], 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for k, found in zip(batch.column(0).to_pylist(), encoder(texts(batch, text)), strict=True):
                keys.append(k)
                ids.append(found + end)
                size += len(found) // 4 + 1
                if size >= FILE_IDS:
                    yield pa.record_batch({"data": pa.array([pack_file(keys, ids)], pa.binary())})
                    keys, ids, size = [], [], 0
        if keys:
            yield pa.record_batch({"data": pa.array([pack_file(keys, ids)], pa.binary())})

    ordered = df.select(key, text).repartitionByRange(key).sortWithinPartitions(key)
    write_files(ordered.mapInArrow(pack, "data binary"), folder, END)


def read_tokens(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """The documents of a folder of token files: ``key``, ``start`` (ids of all documents
    before it, over all files) and ``ids`` (binary, little-endian unsigned 32 bit)."""
    ensure_checkpoint_dir(spark)
    files = read_files(spark, folder)

    def heads(batches):
        for batch in batches:
            for path, data in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                file = TokenFile(data.as_py())
                first, last = int(file.keys[0]), int(file.keys[-1])
                yield pa.record_batch({"path": [path], "first": [first], "last": [last], "n_ids": [file.n_ids]})

    def documents(batches):
        for batch in batches:
            for path, data in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                file = TokenFile(data.as_py())
                stops = np.cumsum(file.lengths)
                for i in range(0, len(stops), 1000):
                    ends = stops[i : i + 1000]
                    starts = ends - file.lengths[i : i + 1000]
                    ids = file.read(int(starts[0]), int(ends[-1])).tobytes()
                    base = starts[0]
                    own = [ids[4 * (a - base) : 4 * (b - base)] for a, b in zip(starts, ends, strict=True)]
                    columns = {"path": [path] * len(own), "key": file.keys[i : i + 1000], "within": starts}
                    yield pa.record_batch(columns | {"ids": pa.array(own, pa.binary())})

    # A file's ids start where those of all files before it end. Files are numbered by their
    # first keys in sorted partitions, so that only one sum for each partition meets in one task.
    # The heads are kept, as sorting looks at its rows twice.
    index = files.mapInArrow(heads, "path string, first long, last long, n_ids long").checkpoint()
    ordered = index.repartitionByRange("first", "last", "path").withColumn("part", F.spark_partition_id()).checkpoint()
    own = Window.partitionBy("part").orderBy("first", "last", "path").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    parts = parts.select("part", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("earlier"))
    index = ordered.withColumn("own", F.coalesce(F.sum("n_ids").over(own), F.lit(0))).join(parts, "part")
    found = files.mapInArrow(documents, "path string, key long, within long, ids binary")
    index = index.selectExpr("path", "earlier + own AS before")
    found = found.join(F.broadcast(index) if ordered.count() <= FEW_FILES else index, "path")
    return found.select(F.col("key").alias(key), (F.col("before") + F.col("within")).alias("start"), "ids")
