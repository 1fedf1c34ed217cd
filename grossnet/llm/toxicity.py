"""Toxicity by non-negative positive-unlabelled learning.

Only some toxic documents are known, and no others are sure to be clean.  A linear
classifier is trained from confirmed toxic examples and unlabelled texts: with the share
of toxic documents (the class prior), the risk on clean texts is the risk on unlabelled
texts less that on the toxic ones among them.  Where this difference falls below zero the
classifier is overfitting, and the step is taken back (Kiryo et al., 2017).

A text's features are its words and their beginnings, so that inflected and compound forms
of a word count too.  Training keeps those that toxic examples hold far more often.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grossnet.llm.text import FOLDED, NOT_ALNUM, Spans, blocks, map_blocks, some, table, words

#: Lengths in bytes of the beginnings of longer words that are features.
STEMS = (4, 5, 6)
#: Toxic examples, and as many times two unlabelled texts, that a classifier is trained from at most.
SAMPLE = 3000
#: Features that a classifier uses at most, and the evidence for each: Dunning's log-likelihood ratio.
FEATURES, EVIDENCE = 4096, 25.0
#: Share of the texts with a feature that are toxic by the class prior, at least.
PURITY = 0.5
#: Share of toxic documents where no labels tell it.
PRIOR = 0.05
THRESHOLD = 0.7


@dataclass
class Classifier:
    """Weights of ``features`` (sorted 32-bit hashes); ``bias`` is the score of a text without any."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def __post_init__(self) -> None:
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.features & 0xFFFFF] = True

    def scores(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        texts = len(at) - 1
        doc, feature = _features(data, at, self.maybe)
        where = np.minimum(np.searchsorted(self.features, feature), max(len(self.features) - 1, 0))
        known = self.features[where] == feature if len(self.features) else np.zeros(len(feature), bool)
        pairs = np.unique(doc[known] * len(self.features) + where[known])
        total = np.bincount(pairs // max(len(self.features), 1), self.weights[pairs % max(len(self.features), 1)], texts)
        return 1 / (1 + np.exp(-np.clip(self.bias + total, -30, 30)))


def _features(data: np.ndarray, at: np.ndarray, maybe: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) pairs, with repeats; only those that ``maybe`` lets through."""
    starts, ends, first = words(data, at, NOT_ALNUM)
    spans, doc = Spans(FOLDED[data]), np.repeat(np.arange(len(at) - 1), np.diff(first))
    docs, found = [], []
    for size in (0, *STEMS):
        long = slice(None) if not size else ends - starts > size
        h = spans.hash(starts[long], starts[long] + size if size else ends) >> np.uint64(32)
        own = doc[long]
        if maybe is not None:
            hit = maybe[h & np.uint64(0xFFFFF)]
            h, own = h[hit], own[hit]
        docs.append(own)
        found.append(h.astype(np.int64))
    return np.concatenate(docs), np.concatenate(found)


def _evidence(k1: np.ndarray, n1: int, k2: np.ndarray, n2: int) -> np.ndarray:
    """Dunning's ratio for shares k1 / n1 and k2 / n2; 0 where the first isn't larger."""

    def log_likelihood(k: np.ndarray, n: int, p: np.ndarray) -> np.ndarray:
        p = np.clip(p, 1e-12, 1 - 1e-12)
        return k * np.log(p) + (n - k) * np.log(1 - p)

    both = (k1 + k2) / (n1 + n2)
    ratio = 2 * (log_likelihood(k1, n1, k1 / n1) + log_likelihood(k2, n2, k2 / n2) - log_likelihood(k1, n1, both) - log_likelihood(k2, n2, both))
    return np.where(k1 / n1 > k2 / n2, ratio, 0)


def fit(texts: list[np.ndarray], toxic: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05, decay: float = 1e-3) -> Classifier:
    """A classifier from each text's distinct features, confirmed toxic or unlabelled, by full-batch Adam.

    Copies count once: their words would look like evidence.
    """
    one = {(t.tobytes(), flag): i for i, (t, flag) in enumerate(zip(texts, toxic.tolist()))}
    texts, toxic = [texts[i] for i in one.values()], toxic[list(one.values())]
    rows, flat = np.repeat(np.arange(len(texts)), [len(t) for t in texts]), np.concatenate([*texts, np.zeros(0, np.int64)])
    n1, n2 = int(toxic.sum()), int((~toxic).sum())
    if not n1 or not n2:
        return Classifier(np.zeros(0, np.int64), np.zeros(0), float(np.log(prior / (1 - prior))))
    names, k1 = np.unique(flat[toxic[rows]], return_counts=True)
    others, counts = np.unique(flat[~toxic[rows]], return_counts=True)
    k2 = np.zeros(len(names))
    _, i, j = np.intersect1d(names, others, assume_unique=True, return_indices=True)
    k2[i] = counts[j]
    mostly_toxic = prior * k1 / n1 >= PURITY * k2 / n2
    evidence = np.where(mostly_toxic, _evidence(k1, n1, k2, n2), 0)
    best = np.argsort(-evidence)[:FEATURES]
    names = np.sort(names[best[evidence[best] >= EVIDENCE]])
    known = np.isin(flat, names)
    rows, columns = rows[known], np.searchsorted(names, flat[known])

    w, m, v = (np.zeros(len(names) + 1) for _ in range(3))  # the bias is last
    w[-1] = np.log(prior / (1 - prior))
    for step in range(1, steps + 1):
        z = w[-1] + np.bincount(rows, w[columns], len(texts))
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        as_clean = np.logaddexp(0, z)
        pull = np.where(toxic, prior * (p - 1) / n1, 0)  # toxic examples as toxic
        push = np.where(toxic, -prior * p / n1, p / n2)  # all others as clean: unlabelled texts less the toxic share
        left = as_clean[~toxic].mean() - prior * as_clean[toxic].mean()
        slope = pull + push if left >= 0 else -push
        g = np.append(np.bincount(columns, slope[rows], len(names)), slope.sum()) + decay * prior * w * np.append(np.ones(len(names)), 0)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w = w - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return Classifier(names, w[:-1], float(w[-1]))


def train(docs: DataFrame, toxic: DataFrame, prior: float, sample: int = SAMPLE) -> Classifier:
    """A classifier from ``docs`` (doc_id, text) and the ids of ``toxic`` ones.

    The unlabelled texts are a sample of all ``docs``, known toxic ones among them, as the risk estimate asks for.
    At most ``sample`` toxic and twice as many unlabelled documents are used, those with the smallest hash of their id.
    Only their features come to the driver.
    """

    def rows(batch: pa.RecordBatch, data: np.ndarray, at: np.ndarray) -> dict:
        doc, feature = _features(data, at)
        pairs = np.unique((doc << 32) | feature)
        ends = np.searchsorted(pairs >> 32, np.arange(len(at)))
        return {"toxic": batch.column("toxic"), "features": pa.ListArray.from_arrays(
            pa.array(ends, pa.int32()), pa.array((pairs & 0xFFFFFFFF).astype(np.uint32).view(np.int32), pa.int32()))}

    ids = docs.select("doc_id").where("doc_id is not null").distinct()
    known = ids.join(toxic.select("doc_id").distinct(), "doc_id", "left_semi")
    chosen = [some(x, n, "doc_id").withColumn("toxic", F.lit(flag)) for x, n, flag in ((known, sample, True), (ids, 2 * sample, False))]
    few = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    got = map_blocks(few.select("toxic", "text"), rows, "toxic boolean, features array<int>").toArrow()
    texts = [f.values.to_numpy().view(np.uint32).astype(np.int64) for f in got["features"]]
    return fit(texts, np.array(got["toxic"].to_pylist(), bool), prior)


def toxicity(text: str, classifier: Classifier) -> Column:
    """The score (0 to 1) of each whole text of the column ``text``; a null text scores as an empty one."""

    def scores(texts: pa.Array) -> pa.Array:
        parts = [classifier.scores(data, at) for _, data, at in blocks(iter([pa.RecordBatch.from_arrays([texts], ["text"])]))]
        return pa.array(np.concatenate([*parts, np.zeros(0)]))

    return F.arrow_udf(scores, "double")(F.col(text))


def score(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """``docs`` with the ``toxicity`` of its texts as score; a column of that name is replaced.  Repeated rows and rows without doc_id are scored too."""
    return docs.withColumn("score", toxicity("text", classifier))


def learned(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1, prior: float | None = None) -> Classifier:
    """A classifier from the labels (doc_id, toxic) of all rows outside fold ``held_out``.

    A row's fold is crc32(doc_id) modulo ``folds``.  ``prior`` is the share of toxic documents in the corpus.  Without it, the
    labelled rows give it if some are clean, and PRIOR stands in if all are toxic, as then they say nothing of the corpus.
    """
    open_fold = F.crc32(F.col("doc_id").cast("string")) % folds != held_out
    known = labels.where(open_fold & F.col("toxic").isNotNull())
    share = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    if prior is None:
        prior = PRIOR if share in (0, 1) else share
    return train(docs.where(open_fold), known.where("toxic = 1"), prior)


def toxicity_at(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted (1 from THRESHOLD on).

    held_out marks the documents whose labels were not used.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text")
    classifier = learned(docs, table(spark, folder, "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    return score(docs, classifier).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
