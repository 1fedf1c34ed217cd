"""Benchmark items that documents contain, by greedy string tiling.

An item is compared with a document as a sequence of words (letters and digits, in any
case).  The longest run of words that both have unmarked becomes a tile and is marked,
again and again, until no run of LEAST words is left.  Tiles may lie in any order, so an
item is found even when its sentences were moved around or apart.  Its coverage is the
share of its words that tiles hold.

Only documents that share a seed, a run of LEAST words, with an item can have a tile.
One pass over the texts tests each run against a Bloom filter of all seeds, whose size is
fixed, and keeps just the stretches that pass.  Joins on the seeds then pair documents with items.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grossnet.llm.text import FOLDED, NOT_ALNUM, Spans, bloom_filter, map_blocks, stored, table, words

#: Words of a seed and of the shortest tile.
LEAST = 5
#: Share of an item's words that tiles must cover.
COVERAGE = 0.6
#: Stands between stretches of a document and matches no word.
GAP = 0


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), pa.array(values.view(np.int64), pa.int64()))


def _runs(data: np.ndarray, at: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words, each text's first word, where runs of ``least`` words begin, and the runs' hashes."""
    starts, ends, first = words(data, at, NOT_ALNUM)
    tokens = Spans(FOLDED[data]).hash(starts, ends)
    begin = np.arange(len(tokens))
    begin = begin[begin + least <= np.repeat(first[1:], np.diff(first))]
    return tokens, first, begin, Spans(tokens).hash(begin, begin + least)


def _whole(tokens: np.ndarray, first: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The texts of fewer than ``least`` words, at least one, and the hash of all words of each."""
    short = np.flatnonzero((np.diff(first) < least) & (np.diff(first) > 0))
    return short, Spans(tokens).hash(first[short], first[short + 1])


def tiles(item: np.ndarray, text: np.ndarray, least: int = LEAST) -> list[tuple[int, int, int]]:
    """(start in item, start in text, length) of the tiles, longest first; GAP in ``text`` belongs to none."""
    sides, free, out = (Spans(item), Spans(text)), (np.ones(len(item), bool), text != GAP), []

    def open_runs(k: int, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(free[k]):
            return np.zeros(0, int), np.zeros(0, np.uint64)
        taken = np.concatenate(([0], np.cumsum(~free[k])))
        begin = np.flatnonzero(taken[n:] == taken[:-n])
        return begin, sides[k].hash(begin, begin + n)

    most = len(item)
    while True:
        low, high = least - 1, most  # a common run of n words has one of n - 1
        while low < high:
            n = (low + high + 1) // 2
            low, high = (n, high) if np.isin(open_runs(0, n)[1], open_runs(1, n)[1]).any() else (low, n - 1)
        if low < least:
            return out
        most = low
        begin, hashes = open_runs(1, low)
        places: dict[int, list[int]] = {}
        for b, h in zip(begin[::-1].tolist(), hashes[::-1].tolist()):
            places.setdefault(h, []).append(b)
        for a, h in zip(*(x.tolist() for x in open_runs(0, low))):
            while free[0][a:a + low].all() and places.get(h):
                b = places[h].pop()
                if free[1][b:b + low].all():
                    free[0][a:a + low] = free[1][b:b + low] = False
                    out.append((a, b, low))


def contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, least: int = LEAST) -> DataFrame:
    """One row for each document (doc_id, text) and benchmark item (item_id, text) that it contains.

    Returns doc_id, item_id, n_tiles, covered (words in tiles), n_words (of the item) and coverage,
    for coverage of at least ``coverage``.

    * Null and empty texts contain nothing.  An item of fewer than ``least`` words is found where all of it stands in one piece.
    * Rows without doc_id or item_id take no part.  Rows that repeat an id are compared one by one, and the best counts.
    """

    def item_rows(batch: pa.RecordBatch, data: np.ndarray, at: np.ndarray) -> dict:
        tokens, first, begin, runs = _runs(data, at, least)
        short, whole = _whole(tokens, first, least)
        begin, runs = np.append(begin, first[short]), np.append(runs, whole)
        order = np.argsort(begin, kind="stable")
        return {"item_id": batch.column("item_id"), "item": _lists(tokens, first[1:]), "seeds": _lists(runs[order], np.searchsorted(begin[order], first[1:]))}

    items = map_blocks(benchmark.where("item_id is not null").select("item_id", "text"), item_rows,
                       f"item_id {dict(benchmark.dtypes)['item_id']}, item array<long>, seeds array<long>")
    items = stored(items.withColumn("item_row", F.monotonically_increasing_id()), "items")
    seeds = items.select("item_row", F.size("item").alias("n_words"), F.explode("seeds").alias("seed"))
    seeds = seeds.groupBy("item_row", "n_words", "seed").agg(F.count("seed").alias("places"))
    passed = bloom_filter(seeds, "seed")
    lengths = [least] + [r.n_words for r in seeds.where(F.col("n_words") < least).select("n_words").distinct().collect()]

    def doc_rows(batch: pa.RecordBatch, data: np.ndarray, at: np.ndarray) -> dict:
        begin, size, runs = [], [], []
        for n in lengths:
            tokens, first, start, run = _runs(data, at, n)
            hit = np.flatnonzero(passed(run))
            begin.append(start[hit])
            size.append(np.full(len(hit), n))
            runs.append(run[hit])
        order = np.argsort(np.concatenate(begin), kind="stable")
        begin, size, runs = (np.concatenate(x)[order] for x in (begin, size, runs))
        depth = np.bincount(begin, minlength=len(tokens) + 1) - np.bincount(begin + size, minlength=len(tokens) + 1)
        inside = np.cumsum(depth) > 0
        cut = np.searchsorted(begin, first)
        keep = np.flatnonzero(np.diff(cut))
        stretches = []
        for d in keep:
            own = np.flatnonzero(inside[first[d]:first[d + 1]]) + first[d]
            gaps = np.flatnonzero(np.diff(own) > 1) + 1
            stretches.append(np.insert(tokens[own], gaps, np.uint64(GAP)))
        ends = np.cumsum([len(s) for s in stretches], dtype=np.int64)
        return {"doc_id": batch.column("doc_id").take(pa.array(keep)), "found": _lists(np.concatenate([*stretches, np.zeros(0, np.uint64)]), ends),
                "seeds": _lists(runs, cut[1:][keep])}

    hits = map_blocks(docs.where("doc_id is not null").select("doc_id", "text"), doc_rows,
                      f"doc_id {dict(docs.dtypes)['doc_id']}, found array<long>, seeds array<long>")
    hits = stored(hits.withColumn("doc_row", F.monotonically_increasing_id()), "hits")
    pairs = hits.select("doc_row", F.explode(F.array_distinct("seeds")).alias("seed")).join(seeds, "seed")
    # each word in a tile is in one of its seeds, and a seed has ``least`` words
    pairs = pairs.groupBy("doc_row", "item_row", "n_words").agg(F.sum("places").alias("places")).where(F.col("places") * least >= F.col("n_words") * coverage)
    pairs = pairs.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "doc_row", "item_row")
    both = pairs.join(hits.select("doc_row", "doc_id", "found"), "doc_row").join(items.select("item_row", "item_id", "item"), "item_row")

    def tiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, covered = [], []
            for item, found in zip(batch.column("item"), batch.column("found")):
                t = tiles(item.values.to_numpy().view(np.uint64), found.values.to_numpy().view(np.uint64), min(least, len(item)))
                n.append(len(t))
                covered.append(sum(x[2] for x in t))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "item_id": batch.column("item_id"), "n_tiles": pa.array(n, pa.int32()),
                                              "covered": pa.array(covered, pa.int32()), "n_words": batch.column("n_words")})

    found = both.select("doc_id", "item_id", "n_words", "item", "found").mapInArrow(
        tiled, f"doc_id {dict(docs.dtypes)['doc_id']}, item_id {dict(benchmark.dtypes)['item_id']}, n_tiles int, covered int, n_words int")
    found = found.withColumn("coverage", F.col("covered") / F.col("n_words")).where(F.col("coverage") >= coverage)
    best = found.groupBy("doc_id", "item_id").agg(F.max(F.struct("coverage", "n_tiles", "covered", "n_words")).alias("best"))
    return best.select("doc_id", "item_id", "best.n_tiles", "best.covered", "best.n_words", "best.coverage")


def contaminated_at(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents table under ``folder``."""
    return contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
