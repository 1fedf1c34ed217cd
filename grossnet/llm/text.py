"""Vectorised access to whole texts inside Arrow batches, shared by the corpus operators.

Texts stay UTF-8 bytes in one numpy array per block of rows.  Words are spans of
that array, and a span's 64-bit hash comes from prefix sums of a polynomial hash
(the Karp-Rabin rolling hash), so hashing every word, word prefix or window of
words costs a few array operations, however long a text is.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grossnet.session import work_dir

#: Bytes of text handled at once in a task; a longer text is a block of its own.
BLOCK_BYTES = 1 << 18
#: Bits of a Bloom filter (8 MB).  With more entries more rows pass to the exact joins; none are lost.
FILTER_BITS = 1 << 26

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new table in the shared checkpoint folder and read back.

    Later steps read the table, so a lost executor costs only the tasks that ran
    on it, and steps that need ``df`` twice compute it once.
    """
    spark = df.sparkSession
    path = os.path.join(work_dir(spark, job), "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = max(n, BLOCK_BYTES + 1)
        known = np.full(size, base, np.uint64)
        known[0] = 1
        known = np.cumprod(known, dtype=np.uint64)
        if size <= 4 * BLOCK_BYTES:
            _powers[base] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers, so that any of their bits can be used."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random 64-bit value for each byte; ASCII capitals share theirs with the small letters in FOLDED.
BYTES = mix((np.arange(1, 257, dtype=np.uint64)) * np.uint64(_BASE))
FOLDED = BYTES.copy()
FOLDED[65:91] = BYTES[97:123]


class Spans:
    """Hashes of spans of one sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _power(_BASE, len(values)), out=self.sums[1:])

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Equal for equal spans wherever they lie; different for others but for chance."""
        raw = (self.sums[ends] - self.sums[starts]) * _power(_INVERSE, len(self.sums))[starts]
        return mix(raw + (ends - starts).astype(np.uint64))


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a column, and where each starts (with the end of the last). Null: empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows in their order, at most about BLOCK_BYTES of text at a time, each with ``utf8`` of its texts."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, at = utf8(batch.column(text))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(at, at[first] + BLOCK_BYTES, "right")) - 1)
            yield batch.slice(first, last - first), data[at[first]:at[last]], at[first:last + 1] - at[first]
            first = last


#: The white space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
#: The same and all other ASCII characters that are neither letters nor digits.
NOT_ALNUM = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


def words(data: np.ndarray, at: np.ndarray, separator: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words in ``data``, and each text's first word (with the end of the last)."""
    inside = ~separator[data]
    edges = at[(at > 0) & (at < len(data))]
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    before[edges] = False
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    after[edges - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, at)


def map_blocks(df: DataFrame, rows: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], dict], schema: str | StructType,
               text: str = "text") -> DataFrame:
    """Apply ``rows`` to each block of ``df``; it returns the output columns by name."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            yield pa.RecordBatch.from_pydict(rows(*block))
        pa.default_memory_pool().release_unused()  # the worker may wait long for its next task

    return df.mapInArrow(run, schema)


def bloom_filter(df: DataFrame, hashed: str | Column) -> Callable[[np.ndarray], np.ndarray]:
    """A test, for use in tasks, of which 64-bit hashes may be among those in ``hashed``: two bits each, set on the executors."""
    places = F.array(F.pmod("h", F.lit(FILTER_BITS)), F.pmod(F.shiftright("h", 32), F.lit(FILTER_BITS)))
    bit = df.select((F.col(hashed) if isinstance(hashed, str) else hashed).alias("h")).select(F.explode(places).alias("bit"))
    bit = bit.select((F.col("bit") / 32).cast("int").alias("word"), F.expr("shiftleft(1L, int(bit % 32))").alias("bit"))
    found = bit.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    out = np.zeros(FILTER_BITS // 32, np.uint32)
    out[found["word"].to_numpy()] = found["bits"].to_numpy()
    held = df.sparkSession.sparkContext.broadcast(out)

    def is_set(h: np.ndarray) -> np.ndarray:
        h = h % np.uint64(FILTER_BITS)
        return (held.value[h >> np.uint64(5)] >> (h & np.uint64(31)).astype(np.uint32)) & np.uint32(1) > 0

    def passed(h: np.ndarray) -> np.ndarray:
        out = is_set(h)
        out[out] = is_set(h[out] >> np.uint64(32))
        return out

    return passed


def _may_be_in(ids: DataFrame, by: str) -> Column:
    """Whether ``by`` may be one of ``ids``: true for all that are, and for few others."""
    key = F.xxhash64(F.col(by).cast("long"))
    passed = bloom_filter(ids, key)

    def test(h: pa.Array) -> pa.Array:
        return pa.array(passed(h.to_numpy(zero_copy_only=False).view(np.uint64)))

    return F.arrow_udf(test, "boolean")(key)


def only(docs: DataFrame, ids: DataFrame, by: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` whose ``by`` is in ``ids`` (a stored table).  Few texts besides theirs are shuffled."""
    return docs.where(_may_be_in(ids, by)).join(ids, by, "left_semi")


def without(docs: DataFrame, ids: DataFrame, by: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` whose ``by`` is not in ``ids`` (a stored table), null included.  Few texts besides those left out are shuffled."""
    maybe = _may_be_in(ids, by)
    return docs.where(~maybe).union(docs.where(maybe).join(ids, by, "left_anti").select(*docs.columns))


def some(rows: DataFrame, n: int, key: str) -> DataFrame:
    """The ``n`` rows with the smallest hash of ``key``, which no two rows share.  Of more rows, only about twice as many reach the task that picks them."""
    place, of = F.pmod(F.xxhash64(key), F.lit(1 << 40)), rows.count()
    if of > 4 * n:
        rows = rows.where(place < (1 << 40) * (2 * n + 100) // of)
    return rows.orderBy(place, key).limit(n)


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` stored with a number for each row, and the name of that column, which no other has."""
    name = "row"
    while name.lower() in (c.lower() for c in docs.columns):
        name += "_"
    return stored(docs.withColumn(name, F.monotonically_increasing_id()), "numbered"), name
