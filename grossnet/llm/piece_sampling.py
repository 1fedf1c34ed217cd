"""Sampled SentencePiece segmentations, and lossless decoding.

A text can be cut into vocabulary pieces in many ways; training on varied cuts makes a model
robust.  The pieces over a stretch of text form a lattice.  Forward filtering sums the
probability of all paths up to each place; backward sampling then draws one path from the end.
Each draw is a hash of the seed, the row's key and the place in its text, so a row is cut the
same way on any executor and in any run.

The probability of a piece follows Zipf's law on its rank in the vocabulary.  Pieces for single
bytes stand in where no other piece fits, so any text can be encoded.  No piece holds parts of
two stretches: a run of letters, digits or signs with the blanks before it.  As in the library,
a text gets a blank in front, which decoding drops.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from grossnet.llm.lexemes import Known
from grossnet.llm.text import BYTES, Spans, map_blocks, mix, table

SEED = 1
#: Stretches whose lattices a task remembers (about 200 bytes each); it starts anew beyond that.
REMEMBER = 150_000
#: Lattices computed at once.
PORTION = 1 << 12
#: Log-probability of a byte piece: taken only where nothing else fits.
BYTE = -40.0

_KIND = np.full(256, 3, np.uint8)
_KIND[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_KIND[48:58] = 2
_KIND[32] = 0


def _ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... (sizes[0] of them), starts[1], ..."""
    before = np.concatenate(([0], np.cumsum(sizes)))
    return np.repeat(starts - before[:-1], sizes) + np.arange(before[-1])


class Column:
    """An array that grows at its end."""

    def __init__(self, dtype: type):
        self.all, self.n = np.zeros(1024, dtype), 0

    def extend(self, values: np.ndarray) -> None:
        if self.n + len(values) > len(self.all):
            self.all = np.concatenate((self.all[:self.n], np.zeros(self.n + len(values), self.all.dtype)))
        self.all[self.n:self.n + len(values)] = values
        self.n += len(values)


class Pieces:
    """The vocabulary of a SentencePiece model file."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.text = [b""] * model.get_piece_size()
        for i in ids:
            piece = model.id_to_piece(i)
            self.text[i] = bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
        self.flat = np.frombuffer(b"".join(self.text), np.uint8)
        self.sizes = np.array([len(t) for t in self.text])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.byte = np.full(256, -1)
        whole = np.array([i for i in ids if not model.is_byte(i)])
        for i in set(ids) - set(whole.tolist()):
            self.byte[self.text[i][0]] = i
        if (self.byte < 0).any():
            raise ValueError("the model has no pieces for single bytes")
        self.lengths = np.unique(self.sizes[whole])
        self.weight = np.full(len(self.text), BYTE)
        order = np.argsort([-model.get_score(int(i)) for i in whole], kind="stable")
        self.weight[whole[order]] = -np.log(np.arange(len(whole)) + 10.0)
        keys = Spans(BYTES[self.flat]).hash(self.starts[whole], self.starts[whole] + self.sizes[whole]) | np.uint64(1)
        self.known, self.maybe = Known(), np.zeros(1 << 20, bool)
        self.known.add(keys, whole)
        self.maybe[keys >> np.uint64(44)] = True
        self.forget()

    def forget(self) -> None:
        self.seen, self.lead, self.piece, self.upto = Known(), Column(np.int64), Column(np.int32), Column(np.float32)

    def stretches(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of each stretch's first place; the lattices of new ones are computed."""
        if self.seen.count > REMEMBER:
            self.forget()
        keys = Spans(BYTES[data]).hash(starts, ends) | np.uint64(1)
        at = self.seen.find(keys)
        new = np.flatnonzero(at < 0)
        if len(new):
            fresh, one = np.unique(keys[new], return_index=True)
            for i in range(0, len(fresh), PORTION):
                some = new[one[i:i + PORTION]]
                zero, lead, piece, upto = self.lattice(data, starts[some], ends[some])
                self.seen.add(fresh[i:i + PORTION], zero + self.lead.n)
                self.lead.extend(lead + self.piece.n)
                self.piece.extend(piece)
                self.upto.extend(upto)
            at[new] = self.seen.find(keys[new])
        return at

    def lattice(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """The pieces that end at each place of the stretches, with their share of all paths there.

        Places are numbered through all stretches, with one before the first byte of each.  Returns the
        number of each stretch's first place, the first piece of each place, and of the pieces: id, and
        the share of all paths to their place that end in them or in pieces listed before them.
        """
        sizes = ends - starts
        zero = np.cumsum(sizes + 1) - sizes - 1
        spans = Spans(BYTES[data])
        at, depth = _ragged(starts, sizes), _ragged(np.zeros(len(sizes), int), sizes)
        node, room = np.repeat(zero, sizes) + depth, np.repeat(sizes, sizes) - depth
        to, piece = [node + 1], [self.byte[data[at]]]
        for n in self.lengths:
            fits = np.flatnonzero(room >= n)
            keys = spans.hash(at[fits], at[fits] + n) | np.uint64(1)
            maybe = np.flatnonzero(self.maybe[keys >> np.uint64(44)])
            found = self.known.find(keys[maybe])
            hit = found >= 0
            to.append(node[fits[maybe[hit]]] + n)
            piece.append(found[hit])
        to, piece = np.concatenate(to), np.concatenate(piece)
        deep = np.zeros(zero[-1] + sizes[-1] + 1, int)
        deep[node + 1] = depth + 1
        order = np.argsort((deep[to] << 40) | (to << 8) | (255 - self.sizes[piece]))  # long pieces, the likely ones, first
        to, piece = to[order], piece[order]
        first = np.flatnonzero(np.concatenate(([True], to[1:] != to[:-1])))
        layers = np.searchsorted(deep[to[first]], np.arange(1, deep.max() + 2))
        score, part = np.zeros(len(deep)), self.weight[piece]
        edge = np.append(first, len(to))
        for i, j in zip(layers[:-1], layers[1:]):  # all places at the same distance from their stretch's start
            a, b = edge[i], edge[j]
            part[a:b] += score[to[a:b] - self.sizes[piece[a:b]]]
            score[to[first[i:j]]] = np.logaddexp.reduceat(part[a:b], first[i:j] - a)
        share = np.exp(part - score[to])
        total = np.cumsum(share)
        upto = total - np.repeat(total[first] - share[first], np.diff(edge))
        upto[edge[1:] - 1] = 1.0
        lead = np.zeros(len(deep), int)
        lead[to[first]] = first
        return zero, lead, piece, upto

    def encode(self, data: np.ndarray, at: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts, and where each text's begin (with the end of the last); ``seeds``: one for each text."""
        put = np.insert(data, at[:-1], 32)
        at = at + np.arange(len(at))
        kind = _KIND[put]
        new = np.concatenate(([True], (kind[1:] != kind[:-1]) & (kind[:-1] != 0)))
        new[at[:-1]] = True
        starts = np.flatnonzero(new)
        ends = np.append(starts[1:], len(put))
        first = np.searchsorted(starts, at)
        stop = self.stretches(put, starts, ends)
        lead, piece, upto = self.lead.all, self.piece.all, self.upto.all

        draw = mix(np.repeat(seeds, np.diff(first)) + (np.arange(len(starts)) - np.repeat(first[:-1], np.diff(first))).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        place, row, steps = stop + ends - starts, np.arange(len(starts)), []
        while len(row):
            draw = mix(draw + np.uint64(1))
            edge, share = lead[place], (draw >> np.uint64(11)) * 2.0**-53
            beyond = np.flatnonzero(share >= upto[edge])
            while len(beyond):
                edge[beyond] += 1
                beyond = beyond[share[beyond] >= upto[edge[beyond]]]
            steps.append((row, piece[edge]))
            place = place - self.sizes[piece[edge]]
            on = place > stop
            row, place, stop, draw = row[on], place[on], stop[on], draw[on]
        n = np.zeros(len(starts), int)
        for row, _ in steps:
            n[row] += 1
        last = np.cumsum(n)
        out = np.zeros(last[-1], np.int32)
        for k, (row, ids) in enumerate(steps):
            out[last[row] - 1 - k] = ids
        return out, np.concatenate(([0], last))[first]

    def decode(self, ids: np.ndarray, cut: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all texts and where each starts; the reverse of ``encode``."""
        sizes = self.sizes[ids]
        put = self.flat[_ragged(self.starts[ids], sizes)]
        at = np.concatenate(([0], np.cumsum(sizes)))[cut]
        filled = at[:-1][np.diff(at) > 0]
        kept = np.ones(len(put), bool)
        kept[filled] = False
        return put[kept], np.concatenate(([0], np.cumsum(np.diff(at) - (np.diff(at) > 0))))


@lru_cache(maxsize=2)
def pieces(path: str) -> Pieces:
    """One for each model in a Python worker."""
    return Pieces(path)


def encode(docs: DataFrame, model: str, seed: int = SEED) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, pieces (ids), n_pieces, and lossless: whether they decode to the text.

    ``model`` is the path of a .model file with byte pieces that every executor can read.  Rows are cut by
    the seed and their doc_id.  A null text is encoded as an empty one: a blank alone.
    """

    def rows(batch: pa.RecordBatch, data: np.ndarray, at: np.ndarray) -> dict:
        vocabulary = pieces(model)
        ids, cut = vocabulary.encode(data, at, mix(batch.column("_key").to_numpy().view(np.uint64)))
        back, starts = vocabulary.decode(ids, cut)
        same = np.diff(starts) == np.diff(at)
        if not (same.all() and np.array_equal(back, data)):
            same = np.array([np.array_equal(back[i:j], data[k:m]) for i, j, k, m in zip(starts[:-1], starts[1:], at[:-1], at[1:])])
        return {"doc_id": batch.column("doc_id"), "pieces": pa.ListArray.from_arrays(pa.array(cut, pa.int32()), pa.array(ids)),
                "n_pieces": pa.array(np.diff(cut), pa.int32()), "lossless": pa.array(same)}

    keyed = docs.select("doc_id", "text", F.xxhash64(F.lit(seed), F.col("doc_id")).alias("_key"))
    return map_blocks(keyed, rows, f"doc_id {dict(docs.dtypes)['doc_id']}, pieces array<int>, n_pieces int, lossless boolean")


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """doc_id and text of ``encoded`` (doc_id, pieces); null pieces give an empty text."""

    def run(batches):
        for batch in batches:
            lists = [np.asarray(x.values if x.is_valid else [], np.int64) for x in batch.column("pieces")]
            back, at = pieces(model).decode(np.concatenate([*lists, np.zeros(0, np.int64)]), np.concatenate(([0], np.cumsum([len(x) for x in lists], dtype=int))))
            raw = back.tobytes()
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "text": pa.array([raw[i:j].decode() for i, j in zip(at[:-1], at[1:])], pa.string())})

    return encoded.select("doc_id", "pieces").mapInArrow(run, f"doc_id {dict(encoded.dtypes)['doc_id']}, text string")


def sampled_pieces_at(spark: SparkSession, folder: str) -> DataFrame:
    """Sampled segmentations of the documents table under ``folder``, for the piece model in TOKENIZER_DIR."""
    return encode(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
