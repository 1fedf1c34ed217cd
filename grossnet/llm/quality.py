"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages.  Each passage is encoded from how it looks and from what its
words say of a text's quality, a gated attention network weighs the passages, and a classifier
scores their weighted mean (Ilse et al., 2018).  Only documents have labels, so the attention learns by itself which
passages tell: a page of prose with one table of noise is judged as a whole.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grossnet.llm.text import FOLDED, Spans, map_blocks, some, table, words

#: Words of a passage; the last of a text may be shorter.
PASSAGE = 50
#: Labelled documents that a model is trained from at most.
SAMPLE = 3000
THRESHOLD = 0.3
HIDDEN, GATE = 16, 8

#: A class for each byte: small letters, capitals, digits, beyond ASCII, blanks, line feeds, other white space and controls, and signs.
_CLASS = np.full(256, 6)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[128:], _CLASS[32], _CLASS[10] = 0, 1, 2, 3, 4, 5
for _i, _signs in enumerate((".", ",;:", "!?", "|", "%$#&*@", "'\"()-", "<>{}[]=+/\\^~_`")):
    _CLASS[[ord(c) for c in _signs]] = 7 + _i
_CLASSES = 14
#: Numbers that tell how a passage looks, and all with those that tell of its words.
LOOK = _CLASSES + 6
FEATURES = LOOK + 2
#: Words are counted by 16 bits of their hash.  Those in fewer than SEEN labelled documents say nothing.
BUCKETS, SEEN = 1 << 16, 3
#: Parts of the training documents; words are judged for each part by the labels of the others.
PARTS = 5


def encode(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A row of LOOK numbers for each passage, each text's first passage, the words and each text's first word.

    Both kinds of places come with the end of the last text.  Words are given by their buckets.  A text without words is one passage.
    """
    starts, ends, first = words(data, at)
    n = np.diff(first)
    passages = np.maximum(1, -(-n // PASSAGE))
    cut = np.concatenate(([0], np.cumsum(passages)))
    place = np.arange(len(starts)) - np.repeat(first[:-1], n)
    home = np.repeat(cut[:-1], n) + place // PASSAGE

    begin = np.repeat(at[:-1], passages)  # a passage begins with its text or with its first word
    inner = (place % PASSAGE == 0) & (place > 0)
    begin[home[inner]] = starts[inner]
    size = np.diff(np.append(begin, len(data)))
    chars = np.bincount(np.repeat(np.arange(cut[-1]) * _CLASSES, size) + _CLASS[data], minlength=cut[-1] * _CLASSES).reshape(-1, _CLASSES)

    count = np.bincount(home, minlength=cut[-1])
    least = np.maximum(count, 1)
    length = (ends - starts).astype(float)
    mean = np.bincount(home, length, cut[-1]) / least
    spread = np.sqrt(np.maximum(np.bincount(home, length**2, cut[-1]) / least - mean**2, 0))
    h = Spans(FOLDED[data]).hash(starts, ends)
    again = np.concatenate(([False], h[1:] == h[:-1]))[:len(h)] & (place > 0)
    order = np.lexsort((h, home))
    known = np.zeros(len(h), bool)
    known[1:] = (h[order][1:] == h[order][:-1]) & (home[order][1:] == home[order][:-1])
    repeats = np.bincount(home[order], known, cut[-1]) / least
    rest = np.stack([np.log1p(count) / 4, np.minimum(mean, 40) / 10, np.minimum(spread, 40) / 10, np.bincount(home, again, cut[-1]) / least, repeats,
                     np.repeat(np.log1p(n) / 8, passages)], 1)
    return np.concatenate([np.sqrt(chars / np.maximum(size, 1)[:, None]), rest], 1), cut, (h >> np.uint64(48)).astype(np.int64), first


def with_words(x: np.ndarray, cut: np.ndarray, bucket: np.ndarray, first: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """The passages of ``encode`` with a quarter of the mean of their words' ``odds`` and the share of words that have none."""
    n = np.diff(first)
    home = np.repeat(cut[:-1], n) + (np.arange(len(bucket)) - np.repeat(first[:-1], n)) // PASSAGE
    count, known = np.maximum(np.bincount(home, minlength=len(x)), 1), odds[bucket]
    return np.column_stack([x, np.bincount(home, known, len(x)) / count / 4, np.bincount(home, known == 0, len(x)) / count])


def word_odds(texts: np.ndarray, held: np.ndarray) -> np.ndarray:
    """Log odds of good quality for the words of each bucket, from the number of texts of each label (bad, good) and how many of them hold it."""
    share = np.log((held + 1) / (texts[:, None] + 2))
    return np.where(held.sum(0) >= SEEN, share[1] - share[0], 0)


@dataclass
class Model:
    """Weights by name (e and f encode a passage, v and u gate its attention w, c and d classify) and the odds of words."""

    weights: dict[str, np.ndarray]
    odds: np.ndarray

    def forward(self, x: np.ndarray, cut: np.ndarray) -> tuple:
        p = self.weights
        h = np.tanh(x @ p["e"] + p["f"])
        t, s = np.tanh(h @ p["v"]), 1 / (1 + np.exp(-h @ p["u"]))
        a = np.exp(np.clip((t * s) @ p["w"], -20, 20))
        a = a / np.repeat(np.add.reduceat(a, cut[:-1]), np.diff(cut))
        z = np.add.reduceat(a[:, None] * h, cut[:-1])
        return h, t, s, a, z, 1 / (1 + np.exp(-np.clip(z @ p["c"] + p["d"], -30, 30)))

    def scores(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        x, cut, bucket, first = encode(data, at)
        return self.forward(with_words(x, cut, bucket, first, self.odds), cut)[-1]


def fit(x: np.ndarray, cut: np.ndarray, label: np.ndarray, odds: np.ndarray, steps: int = 300, rate: float = 0.03, decay: float = 1e-4, seed: int = 1) -> Model:
    """A model from passages, where each document's begin, and the documents' labels, by full-batch Adam."""
    draw = np.random.default_rng(seed)
    shapes = {"e": (x.shape[1], HIDDEN), "f": (HIDDEN,), "v": (HIDDEN, GATE), "u": (HIDDEN, GATE), "w": (GATE,), "c": (HIDDEN,), "d": (1,)}
    model = Model({k: draw.normal(0, 0.3, s) for k, s in shapes.items()}, odds)
    if not len(label):
        model.weights["c"][:] = model.weights["d"][:] = 0
        return model
    p, m, v = model.weights, {k: np.zeros(s) for k, s in shapes.items()}, {k: np.zeros(s) for k, s in shapes.items()}
    n = np.diff(cut)
    for step in range(1, steps + 1):
        h, t, s, a, z, y = model.forward(x, cut)
        dy = (y - label) / len(label)
        dz = np.repeat(dy[:, None] * p["c"], n, 0)
        da = (dz * h).sum(1)
        da = a * (da - np.repeat(np.add.reduceat(a * da, cut[:-1]), n))  # through the softmax
        dt, ds = da[:, None] * p["w"] * s * (1 - t * t), da[:, None] * p["w"] * t * s * (1 - s)
        dh = (a[:, None] * dz + dt @ p["v"].T + ds @ p["u"].T) * (1 - h * h)
        slope = {"e": x.T @ dh, "f": dh.sum(0), "v": h.T @ dt, "u": h.T @ ds, "w": (t * s).T @ da, "c": z.T @ dy, "d": dy.sum(keepdims=True)}
        for k, g in slope.items():
            g = g + decay * p[k]
            m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.999 * v[k] + 0.001 * g * g
            p[k] -= rate * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.999**step)) + 1e-8)
    return model


def learn(looks: list[np.ndarray], texts: list[np.ndarray], label: np.ndarray) -> Model:
    """A model from each document's passages and words, as ``encode`` gives them, and label.

    A word is judged for a document by the labels of other parts of the sample, or it would seem to tell more than it
    does of new texts.  Copies are in one part and count once.
    """
    key = np.array([zlib.crc32(t.tobytes()) for t in texts], np.int64)
    part, good = key % PARTS, (label > 0.5).astype(int)
    count, held = np.zeros((PARTS, 2)), np.zeros((PARTS, 2, BUCKETS))
    for i in np.unique(key, return_index=True)[1]:
        count[part[i], good[i]] += 1
        held[part[i], good[i], np.unique(texts[i])] += 1
    others = [word_odds(count.sum(0) - n, held.sum(0) - k) for n, k in zip(count, held)]
    x = [with_words(look, np.array([0, len(look)]), text, np.array([0, len(text)]), others[p]) for look, text, p in zip(looks, texts, part)]
    cut = np.concatenate(([0], np.cumsum([len(b) for b in x], dtype=int)))
    return fit(np.concatenate([*x, np.zeros((0, FEATURES))]), cut, label, word_odds(count.sum(0), held.sum(0)))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """A model from ``docs`` (doc_id, text) that ``labels`` (doc_id, quality) covers, at most ``sample`` by a hash of the id.

    Only their encoded passages and words come to the driver.  Null labels are left out; without any label all texts score 0.5.
    """

    def rows(batch: pa.RecordBatch, data: np.ndarray, at: np.ndarray) -> dict:
        x, cut, bucket, first = encode(data, at)
        return {"quality": batch.column("quality"), "x": pa.ListArray.from_arrays(pa.array(cut * LOOK, pa.int32()), pa.array(x.ravel(), pa.float32())),
                "words": pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(bucket, pa.int32()))}

    few = labels.where("quality is not null and doc_id is not null").select("doc_id", F.col("quality").cast("double").alias("quality"))
    few = some(few.groupBy("doc_id").agg(F.max("quality").alias("quality")), sample, "doc_id")
    got = map_blocks(docs.select("doc_id", "text").join(F.broadcast(few), "doc_id").select("quality", "text"), rows, "quality double, x array<float>, words array<int>").toArrow()
    looks = [x.values.to_numpy().reshape(-1, LOOK).astype(float) for x in got["x"]]
    return learn(looks, [w.values.to_numpy() for w in got["words"]], np.array(got["quality"].to_pylist(), float))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of each whole text; a null text scores as an empty one.

    Repeated rows and rows without doc_id are scored like others.
    """

    def rows(batch: pa.RecordBatch, data: np.ndarray, at: np.ndarray) -> dict:
        return {"doc_id": batch.column("doc_id"), "score": pa.array(model.scores(data, at), pa.float64())}

    return map_blocks(docs.select("doc_id", "text"), rows, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")


def quality_at(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted (1 from THRESHOLD on).

    held_out marks the documents whose labels were not used: crc32(doc_id) divisible by 5.
    """
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = score(docs, train(docs, labels.where(~held_out)))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
