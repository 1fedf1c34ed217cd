"""Token ids in binary files of compressed byte planes.

A file holds the documents of one range of doc_ids, in ascending order.  Their ids form
chunks of CHUNK 32-bit integers.  A chunk is transposed, so that all lowest bytes come
first, then all second bytes and so on, and each of the four planes is compressed by itself:
the high planes, mostly zeros, all but vanish.  The layout:

    magic "IDPLANE1"
    the planes of chunk 0, of chunk 1, ...     zstandard frames
    documents: doc_id and length of each       zstandard frame of two arrays of 64-bit integers
    chunk index: id count and the sizes of the four planes of each chunk     32-bit integers
    number of documents, size of their frame, number of chunks               64-bit integers
    magic "IDPLANE1"

All integers are little-endian.  A reader finds any id from the index without decoding others.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from grossnet.llm.lexemes import Memory, lexemes
from grossnet.llm.text import blocks, stored, table
from grossnet.session import work_dir

MAGIC = b"IDPLANE1"
CHUNK = 1 << 18
#: Appended to each document.
END = 1


class Encoder:
    """Token ids as the tokenizers library gives them, without added special tokens; lexemes are remembered."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark deals out the work
        self.library = Tokenizer.from_file(path)
        self.memory = Memory(self.learn, self.forget)
        self.forget()

    def forget(self) -> None:
        self.ids, self.used = np.array([END], np.uint32), 1

    def learn(self, new: list[str]) -> np.ndarray:
        """Where the ids of each lexeme begin in ``ids``, and in the low 24 bits how many there are."""
        got = [x.ids for x in self.library.encode_batch_fast(new, add_special_tokens=False)]
        n = np.array([len(x) for x in got])
        flat = np.concatenate([np.array(x, np.uint32) for x in got])
        if self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate((self.ids[:self.used], np.zeros(len(flat) + self.used, np.uint32)))
        self.ids[self.used:self.used + len(flat)] = flat
        begin = self.used + np.concatenate(([0], np.cumsum(n)[:-1]))
        self.used += len(flat)
        return (begin << 24) | n

    def encode(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each closed by END, and each text's number of ids."""
        starts, ends, first = lexemes(data, at)
        where = np.insert(self.memory.numbers(data, starts, ends), first[1:], 1)  # END is at 0 and has length 1
        n = where & 0xFFFFFF
        sums = np.concatenate(([0], np.cumsum(n)))
        ids = self.ids[np.repeat((where >> 24) - sums[:-1], n) + np.arange(sums[-1])]
        return ids, np.diff(sums[first + np.arange(len(first))])


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One for each tokenizer in a Python worker, with what it has learned."""
    return Encoder(path)


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder that Spark names, as in file:/a, hdfs://host/a, s3://bucket/a or /a."""
    if uri.startswith("file:/"):
        uri = "/" + uri[5:].lstrip("/")
    if uri.startswith(("s3a://", "s3n://")):
        uri = "s3" + uri[3:]
    return fs.FileSystem.from_uri(uri)


def planes(ids: np.ndarray) -> list[bytes]:
    """The four byte planes of a chunk, compressed."""
    whole = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return [zstandard.compress(p.tobytes(), 3) for p in whole]


def joined(parts: list[bytes], n: int) -> np.ndarray:
    """The chunk of ``n`` ids that ``planes`` gave ``parts`` of."""
    whole = np.stack([np.frombuffer(zstandard.decompress(p, n), np.uint8) for p in parts], 1)
    return np.ascontiguousarray(whole).view("<u4").ravel()


class Writer:
    """Writes one file; documents are added in their order."""

    def __init__(self, out: pa.NativeFile):
        self.out, self.rest, self.chunks, self.docs, self.lengths = out, np.zeros(0, np.uint32), [], [], []
        out.write(MAGIC)

    def add(self, doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        self.docs.append(doc_ids.astype("<i8"))
        self.lengths.append(lengths.astype("<i8"))
        self.rest = np.concatenate((self.rest, ids))
        while len(self.rest) >= CHUNK:
            self.chunk(self.rest[:CHUNK])
            self.rest = self.rest[CHUNK:]

    def chunk(self, ids: np.ndarray) -> None:
        parts = planes(ids)
        self.chunks.append([len(ids), *map(len, parts)])
        for p in parts:
            self.out.write(p)

    def close(self) -> tuple[int, int]:
        """Finishes the file; its numbers of documents and ids."""
        if len(self.rest):
            self.chunk(self.rest)
        docs, lengths = (np.concatenate([np.zeros(0, "<i8"), *x]) for x in (self.docs, self.lengths))
        frame, index = zstandard.compress(docs.tobytes() + lengths.tobytes(), 3), np.array(self.chunks, "<u4").reshape(-1, 5)
        for part in (frame, index.tobytes(), np.array([len(docs), len(frame), len(index)], "<i8").tobytes(), MAGIC):
            self.out.write(part)
        return len(docs), int(lengths.sum())


def read(file: pa.NativeFile) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(doc_ids, lengths, ids) of the documents that end in each chunk of one file, in order."""
    size = file.size()
    n, frame, chunks = np.frombuffer(file.read_at(32, size - 32)[:24], "<i8")
    if file.read_at(8, 0) != MAGIC or file.read_at(8, size - 8) != MAGIC:
        raise ValueError("not a complete file of id planes")
    index = np.frombuffer(file.read_at(int(chunks) * 20, size - 32 - int(chunks) * 20), "<u4").reshape(-1, 5).astype(np.int64)
    both = zstandard.decompress(file.read_at(int(frame), size - 32 - int(chunks) * 20 - int(frame)), int(n) * 16)
    docs, lengths = np.frombuffer(both, "<i8").reshape(2, -1)
    ends, at, done, seen = np.cumsum(lengths), len(MAGIC), 0, 0
    waiting: list[np.ndarray] = []
    for count, *sizes in index.tolist():
        parts = []
        for s in sizes:
            parts.append(file.read_at(s, at))
            at += s
        waiting.append(joined(parts, count))
        seen += count
        full = int(np.searchsorted(ends, seen, "right"))
        if full > done:
            ids = np.concatenate(waiting)
            cut = int(lengths[done:full].sum())
            yield docs[done:full], lengths[done:full], ids[:cut]
            waiting, done = [ids[cut:]], full


def write(docs: DataFrame, tokenizer: str, folder: str) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into files under ``folder``; one row for each file: part, path, n_docs, n_ids.

    Files come in ascending doc_id order by part, and so do the documents in each; rows that repeat a
    doc_id are ordered by text.  Null texts are empty.  Rows without doc_id are left out.  A task that runs
    again writes a file of its own, and only the file of the attempt that Spark accepted is listed.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ranged = ranged.repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id", "text").withColumn("part", F.spark_partition_id())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch, data, at in blocks(batches):
            if writer is None:
                store, path = _open(folder)
                store.create_dir(path, recursive=True)
                part = batch.column("part")[0].as_py()
                name = f"ids-{part:06d}-{uuid.uuid4().hex}"
                writer = Writer(store.open_output_stream(f"{path}/{name}"))
            ids, lengths = encoder(tokenizer).encode(data, at)
            writer.add(batch.column("doc_id").to_numpy(), lengths, ids)
        if writer is not None:
            n_docs, n_ids = writer.close()
            writer.out.close()
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "path": [f"{folder}/{name}"],
                                              "n_docs": pa.array([n_docs], pa.int64()), "n_ids": pa.array([n_ids], pa.int64())})

    return stored(ranged.mapInArrow(run, "part int, path string, n_docs long, n_ids long"), "id-files")


def documents(files: DataFrame) -> DataFrame:
    """Per document of ``files``: doc_id, start (ids of all documents before it), n_tokens and ids_crc32, read from the files."""
    before = F.coalesce(F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    listed = files.select("part", "path", before.alias("before"))  # one row a file
    n = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, start in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist()):
                store, path = _open(uri)
                with store.open_input_file(path) as file:
                    for docs, lengths, ids in read(file):
                        ends = np.cumsum(lengths)
                        raw = memoryview(ids.astype("<u4").tobytes())
                        crc = [zlib.crc32(raw[4 * (e - k):4 * e]) for e, k in zip(ends.tolist(), lengths.tolist())]
                        yield pa.RecordBatch.from_pydict({"doc_id": pa.array(docs), "start": pa.array(start + ends - lengths, pa.int64()),
                                                          "n_tokens": pa.array(lengths), "ids_crc32": pa.array(crc, pa.int64())})
                        start += int(ends[-1])

    return listed.repartition(n, "part").select("path", "before").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files_at(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the documents table under ``folder`` with the word tokenizer in TOKENIZER_DIR, and read the files back."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return documents(write(table(spark, folder, "documents"), tokenizer, work_dir(spark, "token-files")))
