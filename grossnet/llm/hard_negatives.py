"""Hard negatives for training embeddings: rows of another label that lie almost as near as a positive.

Vectors become integers, and nearness is their exact inner product.  Most rows never need one.
After a random rotation each row has a few one-bit codes: the signs of its components, then those of
what the codes before it leave over, each stored with its alignment, the length of the vector along the code
(Gao and Long, 2024).  Counting bits gives an estimate, and the Cauchy-Schwarz inequality bounds how far it can be off:
by the length of the rest times that of the anchor.  Rows whose interval can't reach an answer are left
out for certain; the others are scored.  So the result is exact.

Spark deals the rows out in parts of bounded size, and the anchors pass by each part in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grossnet.llm.text import stored

#: Factor that turns components into integers.
SCALE = 256
#: One-bit codes of a row, and bits of a component of a rotated anchor.
CODES, PLANES = 6, 7
#: Rows scored first.
FIRST = 32
#: Bytes of vectors that a task holds, and pairs estimated at once.
PART, BLOCK = 1 << 26, 1 << 16

_ANSWERS = "anchor_id long, positive_id long, vec_id long, positive_score long, score long"


def _rotation(dims: int) -> np.ndarray:
    """A random rotation into a multiple of 64 dimensions."""
    size = -(-dims // 64) * 64
    return np.linalg.qr(np.random.default_rng(1).normal(size=(size, size)))[0][:dims]


class Codes:
    """Integer vectors with one-bit codes of their rotated directions."""

    def __init__(self, vectors: np.ndarray, rotation: np.ndarray):
        rest = vectors @ rotation
        self.length = np.sqrt((rest**2).sum(1))
        self.bits, self.along = [], []
        for _ in range(CODES):
            up = rest > 0
            self.bits.append(np.packbits(up, 1).view(np.uint64))
            self.along.append(np.abs(rest).mean(1))
            rest = rest - self.along[-1][:, None] * np.where(up, 1, -1)
        self.rest = np.sqrt((rest**2).sum(1))

    def bounds(self, anchors: np.ndarray, rows: slice | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated inner products of rotated ``anchors`` with ``rows``, and how far each can be off."""
        step = np.abs(anchors).max(1, keepdims=True) / (2**(PLANES - 1) - 1)
        step[step == 0] = 1
        whole = np.rint(anchors / step)
        lost = np.sqrt(((anchors - whole * step)**2).sum(1))
        shift = 2**(PLANES - 1)
        planes = [np.packbits((whole.astype(np.int64) + shift) >> b & 1, 1).view(np.uint64) for b in range(PLANES)]
        shape = len(anchors), len(self.length[rows])
        out, total = np.zeros(shape), np.empty(shape, np.uint16 if len(planes[0][0]) <= 8 else np.uint32)
        both, ones = np.empty(shape, np.uint64), np.empty(shape, np.uint8)
        for bits, along in zip(self.bits, self.along):
            bits, along, total[:] = bits[rows], along[rows], 0
            for plane in reversed(planes):
                total <<= 1
                for word in range(bits.shape[1]):
                    np.bitwise_and(plane[:, word, None], bits[:, word], out=both)
                    total += np.bitwise_count(both, out=ones)
            # components count positive where the code has a one, and negative elsewhere
            out += total * (2 * along)
            out -= 2 * shift * along * np.bitwise_count(bits).sum(1, dtype=np.int64) + whole.sum(1)[:, None] * along
        length = np.sqrt((anchors**2).sum(1))[:, None]
        off = length * self.rest[rows] + lost[:, None] * self.length[rows]
        return out * step, off + 1e-9 * length * self.length[rows] + 1e-9


def integers(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id, label and vector (floor of ``scale`` times each component, in double precision), one row for each vec_id.

    Rows with a null vec_id or label, a null vector, or a null or non-finite component are left out, and
    vectors of another length than most have.  If rows repeat a vec_id, the smallest label and vector count.
    """
    ok = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()).where(ok)
    usual = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    good = good.where(F.size("embedding") == (usual["n"] if usual else -1))
    good = good.select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("long").alias("label"), vector.alias("vector")).alias("row"))
    return good.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.label", "row.vector")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _best(rows: DataFrame, anchors: DataFrame, same: bool, k: int, low: int, high: int) -> DataFrame:
    """For each anchor and each of its positives, the ``k`` best of ``rows`` that a part holds.

    ``anchors`` has vec_id, label, vector and positives (vec_id, score).  With ``same`` the rows have the anchor's
    label, and there is one positive, whose score sets no limit; otherwise they have another label and
    low * positive <= 100 * score <= high * positive.
    """
    spark = rows.sparkSession
    size = rows.agg(F.count("vec_id").alias("n"), F.max(F.size("vector")).alias("dims")).first()
    dims = max(size["dims"] or 0, 1)
    parts = max(spark.sparkContext.defaultParallelism, -(-size["n"] * dims * 8 // PART))
    held = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part"), F.lit(False).alias("asks"), "vec_id", "label", "vector",
                       F.lit(None).cast(anchors.schema["positives"].dataType).alias("positives"))
    asking = anchors.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"), F.lit(True), "vec_id", "label", "vector", "positives")
    both = held.union(asking).repartition(parts, "part").sortWithinPartitions("part", "asks", "label")
    turn = _rotation(dims)

    def answers(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, codes: Codes, block: pa.RecordBatch) -> Iterator[tuple]:
        own = block.column("label")[0].as_py()
        begin, end = np.searchsorted(labels, [own, own + 1])
        rows = slice(begin, end) if same else np.r_[0:begin, end:len(ids)]
        asked = _matrix(block.column("vector"))
        ids, vectors = ids[rows], vectors[rows]
        about, off = codes.bounds(asked @ turn, rows)
        for anchor, q, positives, est, w in zip(block.column("vec_id").to_pylist(), asked, block.column("positives").to_pylist(), about, off):
            least, most = est - w, est + w
            for positive in positives:
                p = positive["score"]
                floor, top = (-np.inf, np.inf) if same else (-(-low * p // 100), high * p // 100)
                may = np.flatnonzero((most >= floor) & (least <= top) & (ids != anchor))
                # the best by estimate are scored first, so that k of them set a bar for the rest
                first = may[est[may] <= top]
                first = first[np.argpartition(est[first], -FIRST)[-FIRST:]] if len(first) > FIRST else first
                bar = vectors[first] @ q
                bar = bar[(bar >= floor) & (bar <= top)]
                if len(bar) >= k:
                    may = may[most[may] >= np.partition(bar, -k)[-k]]
                score = vectors[may] @ q
                good = (score >= floor) & (score <= top)
                may, score = may[good], score[good]
                for i in np.lexsort((ids[may], -score))[:k]:
                    yield anchor, positive["vec_id"], int(ids[may[i]]), p, int(score[i])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rows of a part come first, by label, then the anchors."""
        here, mine, codes = None, [], None
        for batch in batches:
            part, asks, label = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("part", "asks", "label"))
            cut = np.flatnonzero((part[1:] != part[:-1]) | (asks[1:] != asks[:-1]) | asks[1:] & (label[1:] != label[:-1])) + 1
            found: list[tuple] = []
            for i, j in zip([0, *cut], [*cut, len(part)]):
                if part[i] != here:
                    here, mine, codes = part[i], [], None
                if not asks[i]:
                    mine.append(batch.slice(i, j - i))
                elif mine:
                    if codes is None:
                        t = pa.Table.from_batches(mine).combine_chunks()
                        ids, labels, vectors = t["vec_id"].to_numpy(), t["label"].to_numpy(), _matrix(t["vector"].combine_chunks())
                        codes = Codes(vectors, turn)
                    step = max(1, BLOCK // len(ids))
                    for a in range(i, j, step):
                        found += answers(ids, labels, vectors, codes, batch.slice(a, min(step, j - a)))
            yield pa.RecordBatch.from_arrays([pa.array([x[c] for x in found], pa.int64()) for c in range(5)], [c.split()[0] for c in _ANSWERS.split(", ")])

    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return both.mapInArrow(run, _ANSWERS).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = SCALE) -> DataFrame:
    """The hardest negatives of each positive of each anchor among ``vectors`` (vec_id, label, embedding).

    ``anchors`` is a condition on vec_id and label.  An anchor's positives are the ``positives`` other rows of its label with the highest
    scores.  For each, up to ``negatives`` rows of other labels come back whose score is between ``low`` and ``high`` percent of
    the positive's, the highest first: anchor_id, positive_id, rank, negative_id, positive_score and negative_score.  Ties go to the smaller vec_id.

    ``integers`` says which rows take part.  Scores must fit into 64 bits.
    """
    rows = stored(integers(vectors, scale), "integers")
    asked = rows.where(anchors)
    first = F.array(F.struct(F.lit(0).cast("long").alias("vec_id"), F.lit(0).cast("long").alias("score")))
    near = _best(rows, asked.withColumn("positives", first), True, positives, low, high)
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    near = stored(asked.join(near, "vec_id"), "positives")
    found = _best(rows, near, False, negatives, low, high)
    return found.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
