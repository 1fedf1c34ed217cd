"""Secrets in texts: known patterns, and random strings told from ordinary identifiers.

Two character Markov models, one of random strings and one of ordinary words and
identifiers, are trained from labelled samples: made-up keys, a few common words, and the
words of the whole corpus, of which only counts of neighbouring characters are kept.  A run of key characters is reported when
it is likelier under the first by a log-likelihood ratio of THRESHOLD or more.
Spans are (kind, start, end) in code points, end exclusive.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grossnet.llm.text import blocks, table

#: The kinds, in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Runs that the Markov models judge.
SHORTEST = 20
RUN = re.compile(rf"[A-Za-z0-9+/_=-]{{{SHORTEST},}}")
#: Texts without a match of this hold no secret of any kind.
ANY = r"(?i)password|passwd|secret|token|api_?key|[a-z0-9+/_=-]{20}"
#: Natural logarithm of the ratio: random strings among such runs may be as rare as one in a million.
THRESHOLD = 14.0
#: Words that train the model of ordinary identifiers whatever the corpus holds.
COMMON = """about account action address after again also always amount array because before between build button category change
class client column command common config content context count create current data default delete description directory document
element email error event example export field file filter first follow format function general group handler have header height history
image import index information input internal item language last length level library limit line link list local location manager
market message method model module month more name network never number object option order other output package page parameter path
people picture place point position price primary process product project property public query question reason record reference
region remove report request research resource response result return right search section select service session should small
source special standard start state status store string student support system table target task template text their time title type
under update user value version view water while width window with without word work world would write year"""

ALPHABET = string.ascii_letters + string.digits + "+/_=-"
_CODE = np.full(128, len(ALPHABET), np.uint8)
_CODE[[ord(c) for c in ALPHABET]] = np.arange(len(ALPHABET))


def _codes(s: str) -> np.ndarray:
    """The characters as numbers, with the number of "outside" before them."""
    return _CODE[np.frombuffer(b"\x00" + s.encode("ascii"), np.uint8)]


@dataclass
class Markov:
    """Log-likelihood ratio of each pair of neighbouring characters, random to ordinary."""

    ratio: np.ndarray

    def score(self, s: str) -> float:
        c = _codes(s)
        return float(self.ratio[c[:-1], c[1:]].sum())


def _pairs(c: np.ndarray) -> np.ndarray:
    """How often each code follows each."""
    n = len(ALPHABET) + 1
    return np.bincount(c[:-1].astype(np.int64) * n + c[1:], minlength=n * n).reshape(n, n)


def _log_odds(counts: np.ndarray) -> np.ndarray:
    """Logarithm of the probability of each character after each, from counts of pairs."""
    counts = counts.astype(float)
    counts[:, -1] = 0  # the ends of words
    back = (counts.sum(0) + 1) / (counts.sum() + len(counts))  # a character whatever stands before it
    return np.log((counts + 5 * back) / (counts.sum(1, keepdims=True) + 5))


def train(random: list[str], ordinary: list[str], counts: np.ndarray | int = 0) -> Markov:
    """Both models from labelled samples; ``counts`` are pairs of further ordinary words."""
    def pairs(words: list[str]) -> np.ndarray:
        return _pairs(_codes("\n".join(words)))

    return Markov(_log_odds(pairs(random)) - _log_odds(_identifiers(pairs(ordinary) + counts)))


def random_strings(n: int = 4000, seed: int = 1) -> list[str]:
    """Random keys: hexadecimal, capitals and digits, letters and digits, base 64."""
    draw = np.random.default_rng(seed)
    sets = ("0123456789abcdef", string.ascii_uppercase + string.digits, string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/_-")
    return ["".join(draw.choice(list(sets[i % len(sets)]), draw.integers(20, 64))) for i in range(n)]


def word_pairs(docs: DataFrame) -> np.ndarray:
    """How often each character follows each in the words of all texts, counted where the texts are.

    Words that are long enough to be judged are left out, as keys are among them.
    """
    outside, n = len(ALPHABET), len(ALPHABET) + 1
    code = np.full(256, outside, np.uint8)
    code[:128] = _CODE

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((n, n), np.int64)
        for _, data, at in blocks(batches):
            c = np.full(len(data) + len(at) + 1, outside, np.uint8)  # one outside between texts
            c[np.arange(len(data)) + 1 + np.repeat(np.arange(len(at) - 1), np.diff(at))] = code[data]
            edge = np.flatnonzero(c == outside)
            long = np.flatnonzero(np.diff(edge) > SHORTEST)
            for i, j in zip(edge[long] + 1, edge[long + 1]):
                c[i:j] = outside
            seen += _pairs(c)
        place = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"pair": place, "n": seen.ravel()[place]})

    found = docs.select("text").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(n * n, np.int64)
    out[found["pair"].to_numpy()] = found["n"].to_numpy()
    return out.reshape(n, n)


def _identifiers(words: np.ndarray) -> np.ndarray:
    """Pairs of characters in identifiers that are made of words: as written, in capitals, and joined by signs or by a capital."""
    words = words.astype(float)
    words[-1, -1] = 0
    upper = np.arange(len(words))
    upper[:26] += 26  # small letters stand first in the alphabet
    out = words.copy()
    np.add.at(out, (upper[:, None], upper), words)
    for sign in (ALPHABET.index("_"), ALPHABET.index("-"), ALPHABET.index("/")):
        out[:, sign] += words[:, -1]
        out[sign] += words[-1]
    first = words[-1] / max(words[-1].sum(), 1)
    np.add.at(out, (slice(None), upper), words[:, -1:] * first)
    np.add.at(out, upper, words * (words[-1] / np.maximum(words.sum(0), 1))[:, None])
    return out


def find(text: str, model: Markov | None, threshold: float = THRESHOLD) -> list[tuple[str, int, int]]:
    """The spans of all secrets in ``text``, by start and kind.

    What a pattern finds stays as it is.  What is left of a run beside it is judged like any other run.
    """
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)] + [("hex", *m.span()) for m in HEX.finditer(text)]
    if model:
        rest = text
        for _, start, end in found:
            rest = f"{rest[:start]}{' ' * (end - start)}{rest[end:]}"
        found += [("random", *m.span()) for m in RUN.finditer(rest) if model.score(m[0]) >= threshold]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def _found(column: pa.Array, model: Markov) -> list[list[tuple[str, int, int]]]:
    some = pc.fill_null(pc.match_substring_regex(column, ANY), False).to_pylist()
    return [find(text.as_py(), model) if s else [] for text, s in zip(column, some)]


def _joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{k}:{s}:{e}" for k, s, e in spans)


def scan(docs: DataFrame, model: Markov) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_random.

    ``spans`` lists kind:start:end of all secrets, by start and then in the order of KINDS, joined by
    commas; base_sha256 is the SHA-256 of the same list without random strings.  Null texts are empty.
    Repeated rows and rows without doc_id are scanned like others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, _ in blocks(batches):
            all_spans = _found(batch.column("text"), model)
            base = [[x for x in spans if x[0] != "random"] for spans in all_spans]
            counts = {f"n_{kind}": pa.array([sum(x[0] == kind for x in spans) for spans in all_spans], pa.int64()) for kind in KINDS}
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), **{k: counts[k] for k in ("n_assign", "n_access", "n_hex")},
                "base_sha256": pa.array([hashlib.sha256(_joined(s).encode()).hexdigest() for s in base], pa.string()),
                "spans": pa.array([_joined(s) for s in all_spans], pa.string()), "n_random": counts["n_random"]})

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {dict(docs.dtypes)['doc_id']}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_random long")


def redact(docs: DataFrame, model: Markov, put: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``put``; all else stays. Null texts stay null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, _ in blocks(batches):  # so that few texts are held twice
            at = batch.schema.get_field_index("text")
            column, out = batch.column(at), []
            for text, spans in zip(column, _found(column, model)):
                text, done, parts = text.as_py(), 0, []
                for _, start, end in spans:
                    if start >= done:
                        parts += [text[done:start], put]
                    done = max(done, end)
                out.append("".join(parts) + text[done:] if spans else text)
            yield batch.set_column(at, batch.schema.field(at), pa.array(out, column.type))

    return docs.mapInArrow(run, docs.schema)


def corpus_model(docs: DataFrame) -> Markov:
    """The models from random keys, common words and the words of all ``docs``."""
    return train(random_strings(), COMMON.split(), word_pairs(docs))


def secrets_at(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in the documents table under ``folder``."""
    docs = table(spark, folder, "documents")
    return scan(docs, corpus_model(docs))
