"""Near-duplicate documents by SuperMinHash signatures.

A document is the set of its word shingles.  Each shingle ranks the slots of the
signature by a permutation of its own and offers slot i the value rank + fraction;
a slot keeps the smallest offer.  As one shingle gives every slot another rank,
the slots are less alike than with independent hashes and estimate the similarity
with less variance.  Ranks are offered in ascending order, so a document is done as
soon as no slot can improve: after a rank or two for long texts.

The steps:

1. one pass over the texts gives each document's signature and the digest of its set;
2. documents with equal sets become one node, so exact copies cost nothing further;
3. nodes that agree on all rows of a band share a bucket.  In each bucket, the nodes are
   joined by the tree of their most similar signatures, and those pairs are verified on
   the full shingle sets;
4. connected components of the links, then a second look at the buckets: nodes whose
   signatures come near the threshold with one of another component are compared on their
   full shingle sets, all with all inside the bucket, so that no link which would join two
   groups is missed.  Only what connects components comes out, never all pairs;
5. each document gets the smallest id of its component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grossnet.llm.components import components
from grossnet.llm.text import FOLDED, Spans, map_blocks, mix, only, stored, table, utf8, words

#: Slots of a signature; a prime, so that every step through them visits each slot once.
SLOTS = 127
#: Bands of ROWS slots.  A pair at similarity 0.85 shares no band in 1 of 1.3 million cases, one at 0.8 in 1 of 20,000.
BANDS, ROWS = 25, 5
#: A pair is looked at if its signatures agree on this much less than the threshold at least (over four deviations).
MARGIN = 0.15
#: Nodes of a bucket compared in one task; larger buckets are split into pairs of parts.
PART = 2000


def shingle_sets(data: np.ndarray, at: np.ndarray, size: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``size`` words as sorted hashes; one for a shorter text, none without words."""
    starts, ends, first = words(data, at)
    sequence = Spans(Spans(FOLDED[data]).hash(starts, ends))
    n = np.diff(first)
    last = np.repeat(first[1:], n)
    begin = np.arange(len(starts))
    whole = (begin == np.repeat(first[:-1], n)) & (np.repeat(n, n) < size)
    keep = whole | (begin + size <= last)
    hashes = sequence.hash(begin[keep], np.minimum(begin + size, last)[keep])
    cut = np.concatenate(([0], np.cumsum(keep)))[first]
    return [np.unique(hashes[i:j]) for i, j in zip(cut[:-1], cut[1:])]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """SuperMinHash signatures: a row of SLOTS values for each set, all ones for an empty set."""
    out = np.full(len(sets) * SLOTS, ~np.uint64(0))
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    if not len(row):
        return out.reshape(len(sets), SLOTS)
    h = np.concatenate(sets)
    draw = mix(h)
    at, by = (draw % np.uint64(SLOTS)).astype(np.int64), (1 + (draw >> np.uint64(32)) % np.uint64(SLOTS - 1)).astype(np.int64)
    for rank in range(SLOTS):
        offer = (np.uint64(rank) << np.uint64(56)) | (mix(h + np.uint64(rank)) >> np.uint64(8))
        np.minimum.at(out, row * SLOTS + at, offer)
        open_rows = (out.reshape(-1, SLOTS).max(1) >> np.uint64(56)) > rank
        go = open_rows[row]
        if not go.any():
            break
        h, row, at, by = h[go], row[go], at[go], by[go]
        at = (at + by) % SLOTS
    return out.reshape(len(sets), SLOTS)


def sketch(docs: DataFrame, size: int = 5) -> DataFrame:
    """One row per document: doc_id, n_shingles, digest of the shingle set, bands and sketch (16 bits a slot).

    digest is null for a document without words or text.
    """

    def rows(batch: pa.RecordBatch, data: np.ndarray, at: np.ndarray) -> dict:
        sets = shingle_sets(data, at, size)
        slots = signatures(sets)
        band = np.stack([Spans(mix(slots[:, i * ROWS:(i + 1) * ROWS].ravel())).hash(
            np.arange(len(slots)) * ROWS, np.arange(1, len(slots) + 1) * ROWS) + np.uint64(i) for i in range(BANDS)], 1)
        return {
            "doc_id": batch.column("doc_id"), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "digest": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
            "bands": pa.array(list(mix(band).view(np.int64)), pa.list_(pa.int64())),
            "sketch": pa.array([r.tobytes() for r in slots.astype(np.uint16)], pa.binary()),
        }

    return map_blocks(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), rows,
                      "doc_id long, n_shingles long, digest binary, bands array<long>, sketch binary")


def _tree(slots: np.ndarray, least: float) -> list[tuple[int, int]]:
    """The pairs of the tree of greatest agreement between rows, without those that agree on less than ``least``."""
    best, near = np.full(len(slots), -1.0), np.zeros(len(slots), int)
    out, i = [], 0
    left = np.ones(len(slots), bool)
    for _ in range(len(slots) - 1):
        left[i] = False
        same = (slots == slots[i]).mean(1)
        closer = left & (same > best)
        best[closer], near[closer] = same[closer], i
        i = int(np.where(left, best, -2.0).argmax())
        if best[i] >= least:
            out.append((i, int(near[i])))
    return out


def _near_others(slots: np.ndarray, group: np.ndarray, band: int, least: float) -> np.ndarray:
    """Rows that agree on ``least`` or more with one of another group, and share no band before ``band`` with it."""
    near = np.zeros(len(slots), bool)
    for i in range(len(slots) - 1):
        other = np.flatnonzero(group[i + 1:] != group[i]) + i + 1
        same = slots[other] == slots[i]
        hit = other[(same.mean(1) >= least) & (same.reshape(-1, BANDS, ROWS).all(2).argmax(1) == band)]
        near[hit] = True
        near[i] |= len(hit) > 0
    return near


def _connected(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """(first, other) for all sets that links with 100 * intersection >= percent * union connect."""
    size = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), size)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    some = count > 1
    column, row = (np.cumsum(some) - 1)[column[some[column]]], row[some[column]]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(some.sum()), 4096):
        here = (column >= start) & (column < start + 4096)
        holds = np.zeros((len(sets), 4096), np.float32)
        holds[row[here], column[here] - start] = 1
        shared += holds @ holds.T
    linked = 100 * shared >= percent * (size[:, None] + size - shared)
    out, left = [], np.ones(len(sets), bool)
    for i in range(len(sets)):
        reach = [i] if left[i] else []
        left[i] = False
        for j in reach:
            new = np.flatnonzero(linked[j] & left).tolist()
            left[new] = False
            reach += new
        out += [(i, j) for j in reach[1:]]
    return out


def by_bucket(members: DataFrame, work: Callable[[pa.Table], Iterator[tuple]], schema: str) -> DataFrame:
    """Distinct rows that ``work`` gives for each bucket of ``members``: bucket, node, group and other columns.

    Buckets of one group are left out.  The rows of a bucket meet in one task, at most about 2 * PART of
    them: larger buckets are split, and each pair of its parts is a bucket of its own.
    """
    sizes = members.groupBy("bucket").agg(F.count("node").alias("n"), F.min("group").alias("low"), F.max("group").alias("high"))
    sizes = sizes.where("low != high").select("bucket", F.ceil(F.col("n") / PART).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda x: F.least(own, x) * F.col("parts") + F.greatest(own, x))
    dealt = members.join(sizes, "bucket").withColumn("cell", F.explode(cells)).drop("parts")
    n = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = dealt.repartition(n, "bucket", "cell").sortWithinPartitions("bucket", "cell", "node")
    names = [field.split()[0] for field in schema.split(", ")]

    def ends(t: pa.Table) -> np.ndarray:
        bucket, cell = t["bucket"].to_numpy(), t["cell"].to_numpy()
        return np.append(np.flatnonzero((bucket[1:] != bucket[:-1]) | (cell[1:] != cell[:-1])) + 1, len(bucket))

    def results(t: pa.Table) -> pa.RecordBatch:
        cut = ends(t)
        found = {x for i, j in zip([0, *cut[:-1]], cut) if j - i > 1 for x in work(t.slice(i, j - i))}
        return pa.RecordBatch.from_pydict({name: pa.array([x[k] for x in found], pa.int64()) for k, name in enumerate(names)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None
        for batch in batches:
            t = pa.Table.from_batches([batch])
            t = pa.concat_tables([rest, t]) if rest is not None else t
            cut = ends(t)
            whole = int(cut[-2]) if len(cut) > 1 else 0
            if whole:
                yield results(t.slice(0, whole))
            rest = t.slice(whole).combine_chunks()
        if rest is not None and rest.num_rows:
            yield results(rest)

    return dealt.mapInArrow(run, schema).distinct()


def _slots(t: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(t["sketch"].to_pylist()), np.uint16).reshape(-1, SLOTS)[:, :BANDS * ROWS]


def likely_links(members: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b), a < b, to verify: the tree of greatest agreement of each bucket."""

    def work(t: pa.Table) -> Iterator[tuple]:
        node = t["node"].to_pylist()
        pairs = [(0, 1)] if len(node) == 2 else _tree(_slots(t), threshold - MARGIN)
        yield from ((min(node[i], node[j]), max(node[i], node[j])) for i, j in pairs if node[i] != node[j])

    return by_bucket(members, work, "a long, b long")


def missing_links(members: DataFrame, texts: DataFrame, percent: int, size: int) -> DataFrame:
    """Pairs (a, b) of nodes of different groups that links connect, found on full shingle sets."""

    def close(t: pa.Table) -> Iterator[tuple]:
        near = _near_others(_slots(t), t["group"].to_numpy(), t["band"][0].as_py(), percent / 100 - MARGIN)
        yield from ((t["bucket"][0].as_py(), t["node"][int(i)].as_py(), t["group"][int(i)].as_py()) for i in np.flatnonzero(near))

    def work(t: pa.Table) -> Iterator[tuple]:
        node, group = t["node"].to_pylist(), t["group"].to_pylist()
        for i, j in _connected(shingle_sets(*utf8(t["text"]), size), percent):
            if group[i] != group[j]:
                yield node[i], node[j]

    some = stored(by_bucket(members, close, "bucket long, node long, group long"), "boundary")
    return by_bucket(some.join(texts.withColumnRenamed("doc_id", "node"), "node").select("bucket", "node", "group", "text"), work, "a long, b long")


def verified(pairs: DataFrame, texts: DataFrame, percent: int, size: int) -> DataFrame:
    """The pairs whose shingle sets have 100 * intersection >= percent * union."""
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))

    def rows(batch: pa.RecordBatch, data: np.ndarray, at: np.ndarray) -> dict:
        one, two = shingle_sets(data, at, size), shingle_sets(*utf8(batch.column("text_b")), size)
        keep = []
        for s, t in zip(one, two):
            both = np.sort(np.concatenate((s, t)))
            shared = int((both[1:] == both[:-1]).sum())
            keep.append(shared > 0 and 100 * shared >= percent * (len(both) - shared))
        batch = batch.filter(pa.array(keep, pa.bool_()))
        return {"a": batch.column("a"), "b": batch.column("b")}

    return map_blocks(pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b"), rows, "a long, b long", "text_a")


def near_duplicates(docs: DataFrame, percent: int = 85, size: int = 5) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text; other columns are ignored).

    Returns doc_id, n_shingles, component_id and kept.  Documents are linked when their
    sets of ``size``-word shingles have 100 * intersection >= percent * union; component_id
    is the smallest doc_id reachable by links, and kept marks the document that has it.

    * A text with fewer words is one shingle.  One without words, or null, has none and is linked with nothing.
    * Rows that repeat a doc_id count as one document: their groups join, and all keep or lose together.
    * A row without doc_id is returned with a null component_id and kept, and links nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stored(sketch(docs, size), "sketches")
    named = sketches.where(F.col("digest").isNotNull() & F.col("doc_id").isNotNull())
    sets = stored(named.groupBy("digest").agg(F.min("doc_id").alias("node")), "sets")
    nodes = named.join(sets.withColumnRenamed("node", "doc_id"), ["digest", "doc_id"]).select(F.col("doc_id").alias("node"), "bands", "sketch")
    buckets = nodes.select("node", F.posexplode("bands").alias("band", "bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low != high").select("bucket")
    members = stored(buckets.join(shared, "bucket").join(nodes.select("node", "sketch"), "node"), "buckets")

    # only texts that share a bucket are needed again, and they are gathered once
    texts = stored(only(docs, stored(members.select(F.col("node").alias("doc_id")).distinct(), "nodes")), "texts")
    likely = likely_links(members.withColumn("group", F.col("node")), percent / 100)
    groups = components(verified(likely, texts, percent, size))
    placed = members.join(groups, "node", "left").select("bucket", "band", "node", F.coalesce("component", "node").alias("group"), "sketch")
    more = stored(missing_links(placed, texts, percent, size), "links")
    if not more.isEmpty():
        groups = components(more.union(groups.select("node", "component")))

    homes = sets.join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    if not sketches.groupBy("doc_id").count().where("count > 1 and doc_id is not null").isEmpty():
        same = named.join(homes, "digest").select("doc_id", "component")
        joined = components(same, "doc_id", "component").select(F.col("node").alias("component"), F.col("component").alias("root"))
        homes = homes.join(joined, "component", "left").select("digest", F.coalesce("root", "component").alias("component"))
    out = sketches.select("doc_id", "n_shingles", "digest").join(homes, "digest", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def near_duplicates_at(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents table under ``folder``, at a similarity of 0.85."""
    return near_duplicates(table(spark, folder, "documents"))
