"""Hard negatives against brute force, and the bounds that leave rows out."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from grossnet.llm import hard_negatives as hn


def brute(ids: np.ndarray, labels: np.ndarray, m: np.ndarray, anchors: list[int]) -> set[tuple]:
    out = set()
    for a in anchors:
        at = int(np.flatnonzero(ids == a)[0])
        score = m @ m[at]
        order = np.lexsort((ids, -score))
        for p in [i for i in order if i != at and labels[i] == labels[at]][:5]:
            good = [i for i in order if labels[i] != labels[at] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out |= {(a, int(ids[p]), rank, int(ids[i]), int(score[p]), int(score[i])) for rank, i in enumerate(good[:3], 1)}
    return out


def test_hard_negatives_equal_brute_force_with_ties_copies_and_odd_rows(spark, monkeypatch):
    draw = np.random.default_rng(4)
    for dims in (5, 70):
        m = np.concatenate((draw.normal(size=(300, dims)), np.tile(draw.normal(size=dims), (60, 1)), np.zeros((3, dims)), draw.normal(size=(40, dims)) * 30))
        ids = draw.permutation(len(m)) * 3
        labels = np.where(draw.random(len(m)) < 0.4, 1, draw.integers(-3, 4, len(m)))
        labels[5] = 99  # alone under its label
        rows = [(int(i), int(k), v.tolist(), "x") for i, k, v in zip(ids, labels, m)]
        odd = [(7000, None, [1.0] * dims, "x"), (7002, 1, None, "x"), (None, 1, [1.0] * dims, "x"), (7005, 1, [float("nan")] * dims, "x"),
               (7008, 1, [None] * dims, "x"), (7011, 1, [float("inf")] * dims, "x"), (7014, 1, [1.0], "x")]
        df = spark.createDataFrame(rows + rows[:50] + odd, "vec_id long, label int, embedding array<double>, score string")
        got = {tuple(r) for r in hn.hard_negatives(df, F.col("vec_id") % 4 == 0).collect()}
        assert got == brute(ids, labels, np.floor(m * 256).astype(np.int64), [int(i) for i in ids if i % 4 == 0])
        assert got
    assert hn.hard_negatives(df.where("false"), F.lit(True)).count() == 0


def test_intervals_hold_the_true_score_and_are_narrow():
    draw = np.random.default_rng(6)
    m = np.floor(draw.normal(size=(800, 64)) * 32).astype(np.int64)
    turn = hn._rotation(64)
    about, off = hn.Codes(m, turn).bounds(m[:50] @ turn, slice(None))
    true = m[:50] @ m.T
    assert (np.abs(about - true) <= off).all()
    length = np.sqrt((m**2).sum(1))
    assert (off / (length[:50, None] * length)).mean() < 0.2
