"""Lines, sentences and stretches of words that repeat anywhere in the corpus.

Texts are cut into units, which are normalised (case and white space) and hashed.  Equal
digests are one group, of which the earliest unit by doc_id and place stays; the others are
reported with their offsets in the original text, and can be cut out.  Only digests and
offsets are shuffled, never texts, and after a first count only those of repeated units.

A passage can also begin and end inside a sentence.  So every stretch of STRETCH words is
compared as well, wherever it begins.  To hash few of them, seeds are picked from each text by
winnowing (Schleimer et al., 2003): equal stretches hold the same seeds, so only those with a
seed that repeats can repeat.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grossnet.llm.text import BYTES, Spans, bloom_filter, map_blocks, stored, table, utf8, without, words

#: What separates units.  A passage that was pasted into a line is still made of whole sentences.
PARAGRAPH, LINE, SENTENCE = r"\n[ \t\r\f\v]*\n\s*", r"\n", r"\n|(?<=[.!?])\s+"
#: Words of the shortest part of a line that is compared: shorter ones repeat in texts that have nothing to do with each other.
LEAST_WORDS = 8
#: Words of a seed, and neighbouring places of which one is picked.
SEED, PICK = 8, 5
#: Words of the shortest stretch that is found wherever it begins: it holds PICK places for a seed.
STRETCH = SEED + PICK - 1
#: White space that is not ASCII, or not among the separators of ``words``.
OTHER_SPACE = r"[\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def units(docs: DataFrame, separator: str = SENTENCE, least_words: int = LEAST_WORDS) -> DataFrame:
    """doc_id, start, end (code points, end exclusive) and digest (two longs, key and rest) of each unit.

    Units are whole lines of any length, and what ``separator`` cuts out if it has ``least_words`` or more words.
    """
    cut, line = re.compile(separator), re.compile(LINE)

    def spans(text: str) -> set[tuple[int, int]]:
        out = set()
        for pattern, least in ((cut, least_words), (line, 1)):
            start = 0
            for end, following in [*(m.span() for m in pattern.finditer(text)), (len(text), 0)]:
                if len(text[start:end].split(None, least - 1)) >= least:
                    out.add((start, end))
                start = following
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(i, 1000) for whole in batches for i in range(0, whole.num_rows, 1000)):
            rows, starts, ends, digests = [], [], [], []
            for row, text in enumerate(batch.column("text")):
                text = text.as_py() or ""
                for start, end in spans(text):
                    rows.append(row)
                    starts.append(start)
                    ends.append(end)
                    digests.append(hashlib.blake2b(" ".join(text[start:end].lower().split()).encode(), digest_size=16).digest())
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").take(pa.array(rows, pa.int64())), "start": pa.array(starts, pa.int64()),
                                              "end": pa.array(ends, pa.int64()), "key": pa.array([int.from_bytes(d[:8], "big", signed=True) for d in digests], pa.int64()),
                                              "rest": pa.array([int.from_bytes(d[8:], "big", signed=True) for d in digests], pa.int64())})

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, start long, end long, key long, rest long")


class _Words:
    """The words of a block of texts, normalised, with their offsets in code points."""

    def __init__(self, column: pa.Array):
        # both steps put one character in the place of one, so offsets stay those of the original
        data, at = utf8(pc.replace_substring_regex(pc.utf8_lower(column), OTHER_SPACE, " "))
        self.starts, self.ends, self.first = words(data, at)
        self.points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        self.origin = self.points[at[:-1]]
        self.row = np.repeat(np.arange(len(at) - 1), np.diff(self.first))
        self.hashes = Spans(Spans(BYTES[data]).hash(self.starts, self.ends))

    def within(self, places: np.ndarray, size: int) -> np.ndarray:
        """The ``places`` from which ``size`` words belong to one text."""
        return places[places + size <= self.first[self.row[places] + 1]]

    def seeds(self) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of the seeds: the smallest hash of each PICK neighbouring places."""
        begin = np.arange(max(len(self.starts) - SEED + 1, 0))
        if len(begin) < PICK:
            return begin[:0], np.zeros(0, np.uint64)
        h = self.hashes.hash(begin, begin + SEED)
        picked = np.unique(np.lib.stride_tricks.sliding_window_view(h, PICK).argmin(1) + begin[:len(begin) - PICK + 1])
        picked = self.within(picked, SEED)
        return picked, h[picked]


def stretches(docs: DataFrame) -> DataFrame:
    """One row for each passage of STRETCH or more words that stands earlier in the corpus, with the columns of ``repeated``.

    Each STRETCH words of it stand in the document first_doc_id and nowhere earlier; the first of them begin at first_start.
    """

    def seeds(batch: pa.RecordBatch, data: np.ndarray, at: np.ndarray) -> dict:
        return {"h": pa.array(_Words(batch.column("text")).seeds()[1].view(np.int64))}

    again = stored(map_blocks(docs.select("text"), seeds, "h long").groupBy("h").count().where("count > 1").select("h"), "seeds")
    may_repeat = bloom_filter(again, "h")

    def candidates(batch: pa.RecordBatch, data: np.ndarray, at: np.ndarray) -> dict:
        text = _Words(batch.column("text"))
        place, h = text.seeds()
        place = place[may_repeat(h)]
        change = np.zeros(len(text.starts) + 1, np.int64)
        np.add.at(change, np.maximum(place - PICK + 1, 0), 1)
        np.add.at(change, place + 1, -1)
        begin = text.within(np.flatnonzero(np.cumsum(change)[:-1] > 0), STRETCH)
        row = text.row[begin]
        return {"doc_id": batch.column("doc_id").take(pa.array(row)), "place": pa.array((begin - text.first[row]).astype(np.int32)),
                "start": pa.array(text.points[text.starts[begin]] - text.origin[row]),
                "end": pa.array(text.points[text.ends[begin + STRETCH - 1]] - text.origin[row]),
                "key": pa.array(text.hashes.hash(begin, begin + STRETCH).view(np.int64))}

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, place int, start long, end long, key long"
    found = stored(map_blocks(docs.select("doc_id", "text"), candidates, schema), "stretches")
    first = found.groupBy("key").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("key").alias("n")).where("n > 1")
    first = first.select("key", F.col("first.doc_id").alias("first_doc_id"), F.col("first.start").alias("first_start"))
    later = found.join(first, "key").where("doc_id != first_doc_id or start != first_start")
    # neighbouring places of one passage have the same difference to their rank
    rank = F.dense_rank().over(Window.partitionBy("doc_id", "first_doc_id").orderBy("place"))
    passage = later.withColumn("passage", F.col("place") - rank).groupBy("doc_id", "first_doc_id", "passage")
    passage = passage.agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min_by("first_start", "start").alias("first_start"))
    return passage.select("doc_id", "start", "end", "first_doc_id", "first_start")


def repeated(docs: DataFrame, separator: str = SENTENCE, least_words: int = LEAST_WORDS) -> DataFrame:
    """One row for each unit or longer stretch of words that repeats an earlier one: doc_id, start, end, first_doc_id, first_start.

    The earliest is the one with the smallest doc_id, and there the smallest start; it is not in the result.
    Rows can overlap, as a line, its sentences and a stretch across them can all repeat.
    Null and empty texts have no units.  Rows without doc_id take no part.  Rows that repeat both doc_id
    and text are one document.
    """
    docs = docs.where("doc_id is not null")
    found = stored(units(docs, separator, least_words), "units")
    common = found.groupBy("key").count().where("count > 1").select("key")
    common = stored(found.join(common, "key"), "units")
    first = common.groupBy("key", "rest").agg(F.min(F.struct("doc_id", "start")).alias("first"))
    first = first.select("key", "rest", F.col("first.doc_id").alias("first_doc_id"), F.col("first.start").alias("first_start"))
    later = common.join(first, ["key", "rest"]).where("doc_id != first_doc_id or start != first_start")
    # all lines of an exact copy are repeated, so nothing in it is left to find
    same = docs.groupBy(F.sha2("text", 256).alias("same")).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first != last")
    texts = docs.select("doc_id", F.sha2("text", 256).alias("same")).join(same, "same").where("doc_id != first").select("doc_id").distinct()
    one_each = without(docs.select("doc_id", "text"), stored(texts, "copies"))
    return later.select("doc_id", "start", "end", "first_doc_id", "first_start").union(stretches(one_each)).distinct()


def cut_repeated(docs: DataFrame, units: DataFrame) -> DataFrame:
    """``docs`` without the ``units`` (doc_id, start, end) in their texts; all else stays."""
    names, spans = docs.columns, "cuts"
    while spans.lower() in (c.lower() for c in names):
        spans += "_"
    cuts = units.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias(spans))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            out = []
            for text, own in zip(batch.column(at).to_pylist(), batch.column(spans).to_pylist()):
                if text and own:
                    kept, at_end = [], 0
                    for s in own:
                        kept.append(text[at_end:s["start"]])
                        at_end = max(at_end, s["end"])
                    text = "".join(kept) + text[at_end:]
                out.append(text)
            yield batch.set_column(at, batch.schema.field(at), pa.array(out, batch.column(at).type)).select(names)

    return docs.join(cuts, "doc_id", "left").select(*docs.columns, spans).mapInArrow(run, docs.schema)


def repeated_at(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated lines, sentences and passages of the documents table under ``folder``."""
    return repeated(table(spark, folder, "documents"))
