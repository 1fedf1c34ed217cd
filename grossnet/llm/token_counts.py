"""Token counts by byte-pair merging, without any token identifier.

A word starts as its characters in a linked list.  A heap holds the adjacent pairs that can
merge; the pair of the lowest rank is merged first, and new neighbours enter the heap.  The
count is the number of characters less the number of merges.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from grossnet.llm.lexemes import Memory, lexemes
from grossnet.llm.text import map_blocks, table

#: Tokens beyond which a document doesn't fit one training sequence.
LIMIT = 2048


def merged(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """The number of tokens that byte-pair merging leaves of ``symbols``."""
    n = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    symbols = list(symbols)
    heap = [(ranks[p], i, p) for i, p in enumerate(zip(symbols, symbols[1:])) if p in ranks]
    heapq.heapify(heap)
    left = n
    while heap:
        _, i, pair = heapq.heappop(heap)
        j = after[i]
        if j >= n or (symbols[i], symbols[j]) != pair:
            continue  # one of the two was merged since
        symbols[i], symbols[j] = symbols[i] + symbols[j], ""
        left -= 1
        after[i] = after[j]
        if after[j] < n:
            before[after[j]] = i
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b < n and (p := (symbols[a], symbols[b])) in ranks:
                heapq.heappush(heap, (ranks[p], a, p))
    return left


class Counter:
    """Counts tokens as a tokenizer file of the tokenizers library does.

    The library normalises and splits; merging is done here.  Special tokens' strings
    inside a text are one token each, as is the library's default.
    """

    def __init__(self, path: str):
        spec = json.loads(open(path, encoding="utf-8").read())
        model = spec["model"]
        if model["type"] != "BPE" or model.get("byte_fallback") or model.get("ignore_merges"):
            raise ValueError("only plain byte-pair models are counted")
        pairs = (p.split(" ") if isinstance(p, str) else p for p in model["merges"])
        self.ranks = {(a, b): i for i, (a, b) in enumerate(pairs)}
        self.end = model.get("end_of_word_suffix") or ""
        self.special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        library = Tokenizer.from_file(path)
        self.normalise, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.memory = Memory(lambda new: np.array([self.count(x) for x in new]))

    def count(self, text: str) -> int:
        if text.isascii() and text.isalpha():
            return self.word(text.lower())
        total = len(self.special.findall(text))
        return total + sum(self.word(w) for part in self.special.split(text) if part for w, _ in self.split(self.normalise(part)))

    def word(self, w: str) -> int:
        return merged([*w[:-1], w[-1] + self.end], self.ranks)


@lru_cache(maxsize=2)
def counter(path: str) -> Counter:
    """One for each tokenizer in a Python worker, with what it has learned."""
    return Counter(path)


def token_counts(docs: DataFrame, tokenizer: str, limit: int = LIMIT) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_bytes (UTF-8), n_tokens and over_limit.

    ``tokenizer`` is the path of a .json file that every executor can read.  Null texts are empty.
    """

    def rows(batch: pa.RecordBatch, data: np.ndarray, at: np.ndarray) -> dict:
        starts, ends, first = lexemes(data, at)
        sums = np.concatenate(([0], np.cumsum(counter(tokenizer).memory.numbers(data, starts, ends))))[first]
        return {"doc_id": batch.column("doc_id"), "n_bytes": pa.array(np.diff(at), pa.int64()), "n_tokens": pa.array(np.diff(sums), pa.int64())}

    counts = map_blocks(docs.select("doc_id", "text"), rows, f"doc_id {dict(docs.dtypes)['doc_id']}, n_bytes long, n_tokens long")
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_at(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the documents table under ``folder``, for the word tokenizer in TOKENIZER_DIR."""
    return token_counts(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
