"""Approximate nearest neighbours from balanced posting lists.

Vectors are clustered around centroids, with a penalty that keeps the lists about equally
long, and each centroid has a posting list.  A vector near a boundary is replicated to all
lists whose centroid is hardly farther than the nearest one.  Centroids are few and stay in
memory, linked to their neighbours as a graph in which a search walks to the closest ones.  A
query reads only the lists whose centroids pass a distance-ratio test (Chen et al., 2021).  How
many lists that takes grows with the table, so it is set from the true neighbours of some queries.

Spark deals the lists out.  A long list is split into parts that tasks search separately, and
of equal vectors only the smallest ids take part, as ties go to them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grossnet.llm.text import some, stored, table

#: Vectors to a list, on average, while there are less than MOST lists.
LIST = 256
#: Centroids at most: 64 MB for 1,024 dimensions.  Lists are longer beyond, and are split.
MOST = 16384
#: Vectors that the centroids are trained from at most, those with the smallest hash of their id.
SAMPLE = 20000
#: Lists that hold a vector at most, and how much farther than the nearest their centroids may be.
REPLICAS, BOUNDARY = 4, 1.1
#: Queries compared with all vectors, and the share of their true neighbours that the lists read must hold.
TRIED, RECALL = 200, 0.95
#: Vectors of a list searched in one task.
PART = 4096


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` to all of ``b``, but for rounding."""
    return (a**2).sum(1)[:, None] - 2 * a @ b.T + (b**2).sum(1)


@dataclass
class Graph:
    """Centroids, each with links to near ones in different directions, so that dense groups stay connected."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray, degree: int = 16) -> Graph:
        links = np.tile(np.arange(len(centroids))[:, None], (1, degree))
        for i, c in enumerate(centroids):
            far = ((centroids - c) ** 2).sum(1)
            order = np.argsort(far, kind="stable")
            order = order[order != i][:32 * degree]
            for place in range(degree):
                if not len(order):
                    break
                links[i, place] = order[0]
                # what lies closer to this link than to the centroid is reached through it
                order = order[((centroids[order] - centroids[order[0]]) ** 2).sum(1) > far[order]]
        return cls(centroids, links)

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Distances of each vector to all centroids."""
        return np.sqrt(np.maximum(_squares(vectors, self.centroids), 0))

    def nearest(self, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` nearest centroids found for each vector, nearest first, and their distances.

        All vectors walk at once, each from evenly spaced centroids: every step visits the links of the
        closest centroid not yet left, until the ``k`` closest were all left.
        """
        n, k = len(vectors), min(k, len(self.centroids))
        if k == len(self.centroids):
            far = self.distances(vectors)
            near = np.argsort(far, 1, kind="stable")[:, :k]
            return near, np.take_along_axis(far, near, 1)
        width = min(max(2 * k, 128), len(self.centroids))
        best = np.tile(np.linspace(0, len(self.centroids) - 1, width).astype(int), (n, 1))
        far = ((vectors[:, None] - self.centroids[best]) ** 2).sum(2)
        seen = np.zeros((n, len(self.centroids)), bool)
        seen[np.arange(n)[:, None], best] = True
        left = np.zeros((n, len(self.centroids)), bool)
        rows = np.arange(n)
        while len(rows):
            order = np.argsort(far[rows], 1, kind="stable")
            best[rows], far[rows] = np.take_along_axis(best[rows], order, 1), np.take_along_axis(far[rows], order, 1)
            open_ones = ~left[rows[:, None], best[rows, :k]]
            on = open_ones.any(1)
            rows, step = rows[on], open_ones[on].argmax(1)
            if not len(rows):
                break
            at = best[rows, step]
            left[rows, at] = True
            near = self.links[at]
            d = ((vectors[rows][:, None] - self.centroids[near]) ** 2).sum(2)
            d[seen[rows[:, None], near] | (near == at[:, None])] = np.inf
            seen[rows[:, None], near] = True
            both, ids = np.concatenate((far[rows], d), 1), np.concatenate((best[rows], near), 1)
            keep = np.argpartition(both, width - 1, 1)[:, :width]
            far[rows], best[rows] = np.take_along_axis(both, keep, 1), np.take_along_axis(ids, keep, 1)
        return best[:, :k], np.sqrt(far[:, :k])


def balanced_centroids(vectors: np.ndarray, k: int, rounds: int = 12, seed: int = 1) -> np.ndarray:
    """Centroids of ``k`` clusters of about equal size: a cluster's distance grows with its size."""
    draw = np.random.default_rng(seed)
    centroids = vectors[draw.permutation(len(vectors))[:k]].astype(float)
    size = np.full(k, len(vectors) / k)
    for _ in range(rounds):
        home = np.zeros(len(vectors), int)
        scale = None
        for i in range(0, len(vectors), 4096):
            v = vectors[i:i + 4096]
            d = (v**2).sum(1)[:, None] - 2 * v @ centroids.T + (centroids**2).sum(1)
            scale = np.median(d.min(1)) if scale is None else scale
            home[i:i + 4096] = (d + 0.1 * scale * (size * k / len(vectors) - 1)).argmin(1)
        size = np.bincount(home, minlength=k).astype(float)
        for c in np.flatnonzero(size):
            centroids[c] = vectors[home == c].mean(0)
    return centroids[size > 0]


def usable(vectors: DataFrame, dims: int | None = None) -> DataFrame:
    """vec_id and embedding (doubles) of rows with an id and a vector of finite numbers that are not all zero.

    Vectors of another length than ``dims`` are left out as well, or without it than most have.
    """
    ok = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    good = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    good = good.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ok)
    if dims is None:
        usual = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
        dims = usual["n"] if usual else 0
    return good.where(F.size("embedding") == dims)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _lists(vectors: DataFrame, graph: Graph, most: int, ratio: float) -> DataFrame:
    """``vectors`` (id, embedding) with the list of each centroid within ``ratio`` times the nearest distance."""
    shared = vectors.sparkSession.sparkContext.broadcast(graph)
    size = min(1024, max(16, 49152 // most))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, size):
                part = batch.slice(i, size)
                near, far = shared.value.nearest(_matrix(part.column("embedding")), most)
                row, column = np.nonzero(far <= far[:, :1] * ratio + 1e-12 if np.isfinite(ratio) else far >= 0)
                taken = part.take(pa.array(row))
                yield pa.RecordBatch.from_pydict({"id": taken.column("id"), "embedding": taken.column("embedding"), "list": pa.array(near[row, column], pa.int64())})

    return vectors.select("id", "embedding").mapInArrow(run, "id long, embedding array<double>, list long")


def _reach(heads: DataFrame, points: DataFrame, posted: DataFrame, graph: Graph, k: int) -> tuple[int, float]:
    """Lists that a query must read, and how much farther than the nearest their centroids may be.

    Of the true ``k`` nearest ``heads`` of TRIED ``points``, the lists within both limits hold the share RECALL.
    """
    tried = some(points, TRIED, "id").select("id", "embedding").toArrow()
    if not tried.num_rows:
        return 1, 1.0
    ids, asked = tried["id"].to_numpy(), _matrix(tried["embedding"].combine_chunks())

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The nearest of a task's vectors for each query, without itself."""
        best, far = np.zeros((len(ids), 0), np.int64), np.zeros((len(ids), 0))
        for batch in batches:
            for i in range(0, batch.num_rows, 4096):
                part = batch.slice(i, 4096)
                vec = part.column("id").to_numpy()
                d = _squares(asked, _matrix(part.column("embedding")))
                d[ids[:, None] == vec] = np.inf
                far, best = np.concatenate((far, d), 1), np.concatenate((best, np.tile(vec, (len(ids), 1))), 1)
                keep = np.argsort(far, 1, kind="stable")[:, :k]
                far, best = np.take_along_axis(far, keep, 1), np.take_along_axis(best, keep, 1)
        row, column = np.nonzero(np.isfinite(far))
        yield pa.RecordBatch.from_pydict({"query": pa.array(row), "id": pa.array(best[row, column]), "far": pa.array(far[row, column])})

    true = heads.select("id", "embedding").mapInArrow(nearest, "query long, id long, far double")
    true = true.withColumn("r", F.row_number().over(Window.partitionBy("query").orderBy("far", "id"))).where(F.col("r") <= k)
    held = posted.select("id", "list").join(F.broadcast(true.select("query", "id")), "id").groupBy("query", "id").agg(F.collect_list("list").alias("lists")).toArrow()
    if not held.num_rows:
        return 1, 1.0
    far = graph.distances(asked)
    rank = far.argsort(1, kind="stable").argsort(1)
    query, lists = held["query"].to_pylist(), held["lists"].to_pylist()
    first = [min(own, key=lambda x: rank[q, x]) for q, own in zip(query, lists)]
    place = rank[query, first] + 1
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = np.where(place == 1, 1.0, far[query, first] / far.min(1)[query])
    most = float(np.quantile(ratio, (1 + RECALL) / 2, method="higher")) * (1 + 1e-6)
    within = np.sort(np.where(ratio <= most, place, len(graph.centroids)))
    return int(within[int(np.ceil(RECALL * len(within))) - 1]), most


def neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest of ``vectors`` found for each of ``queries`` (both vec_id, embedding), other than itself.

    Returns query_id, rank from 1, vec_id and score, the Euclidean distance in double precision; ties go to
    the smaller vec_id.  Fewer rows come back only where fewer candidates exist or were found.  Rows that
    ``usable`` leaves out take no part.  Rows that repeat a vec_id with the same vector count once.
    """
    spark = vectors.sparkSession
    good = stored(usable(vectors), "vectors")
    smallest = Window.partitionBy("embedding").orderBy("vec_id")
    # of equal vectors, k and the query itself suffice
    kept = stored(good.distinct().withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= k + 1), "vectors")
    heads = kept.where("place = 1").select(F.col("vec_id").alias("id"), "embedding")
    n = heads.count()
    schema = "query_id long, rank int, vec_id long, score double"
    if not n:
        return spark.createDataFrame([], schema)
    sample = _matrix(some(heads, SAMPLE, "id").select("embedding").toArrow()["embedding"].combine_chunks())
    graph = Graph.of(balanced_centroids(sample, min(MOST, -(-n // LIST))))

    asked = usable(queries, sample.shape[1]).select(F.col("vec_id").alias("query_id"), "embedding").distinct()
    asked = stored(asked.join(heads, "embedding", "left").withColumn("id", F.coalesce("id", "query_id")), "queries")
    points = asked.groupBy("id").agg(F.first("embedding").alias("embedding"))  # equal queries are searched once
    posted = stored(_lists(heads, graph, REPLICAS, BOUNDARY), "lists")
    parts = posted.groupBy("list").agg(F.ceil(F.count("id") / PART).cast("int").alias("parts"))
    probes = _lists(points, graph, *_reach(heads, points, posted, graph, k)).join(F.broadcast(parts), "list")  # a row for each centroid at most
    probes = probes.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select("list", "part", F.lit(True).alias("asks"), "id", "embedding")
    held = posted.join(F.broadcast(parts), "list").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    both = probes.union(held.select("list", "part", F.lit(False), "id", "embedding"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    both = both.repartition(tasks, "list", "part").sortWithinPartitions("list", "part", F.desc("asks"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Queries of a part come first, then its vectors, batch by batch."""
        here, ids, points = None, [], []
        for batch in batches:
            lists, part, asks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("list", "part", "asks"))
            cut = np.flatnonzero((lists[1:] != lists[:-1]) | (part[1:] != part[:-1]) | (asks[1:] != asks[:-1])) + 1
            for i, j in zip([0, *cut], [*cut, len(lists)]):
                if (lists[i], part[i]) != here:
                    here, ids, points = (lists[i], part[i]), [], []
                rows = batch.slice(i, j - i)
                if asks[i]:
                    ids.append(rows.column("id").to_numpy())
                    points.append(_matrix(rows.column("embedding")))
                elif ids:
                    vec, m = rows.column("id").to_numpy(), _matrix(rows.column("embedding"))
                    q, found, score = [], [], []
                    for one, point in zip(np.concatenate(ids), np.concatenate(points)):
                        d = np.sqrt(((m - point) ** 2).sum(1))
                        best = np.lexsort((vec, d))[:k + 1]
                        q.append(np.full(len(best), one))
                        found.append(vec[best])
                        score.append(d[best])
                    yield pa.RecordBatch.from_pydict({"id": pa.array(np.concatenate(q)), "head": pa.array(np.concatenate(found)), "score": pa.array(np.concatenate(score))})

    near = both.mapInArrow(search, "id long, head long, score double").distinct()
    near = near.withColumn("r", F.row_number().over(Window.partitionBy("id").orderBy("score", "head"))).where(F.col("r") <= k + 1).drop("r")
    copies = kept.join(heads.withColumnRenamed("id", "head"), "embedding").select("head", "vec_id")
    near = near.join(copies, "head").withColumn("r", F.row_number().over(Window.partitionBy("id").orderBy("score", "vec_id"))).where(F.col("r") <= k + 1)
    answers = asked.select("query_id", "id").join(near.select("id", "vec_id", "score"), "id").where("vec_id != query_id")
    answers = answers.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))).where(F.col("rank") <= k)
    return answers.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def neighbours_at(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest neighbours of every vector of the embeddings table under ``folder`` whose vec_id is divisible by 100."""
    vectors = table(spark, folder, "embeddings")
    return neighbours(vectors, vectors.where("vec_id % 100 = 0"))
