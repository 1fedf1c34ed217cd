"""Texts as sequences of lexemes, the pieces between which a word tokenizer never merges.

Most lexemes of a corpus repeat.  A task finds them with array operations, looks up what it
knows of each by a 64-bit hash, and gives only new ones to a tokenizer.  The result is that
of the whole text, because lexemes end where the tokenizer's own rules split: at white space,
between ASCII letters, digits and signs.  Where those rules need more context (apostrophes,
special tokens, signs beside characters beyond ASCII), everything up to the next white space
is one lexeme.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from grossnet.llm.text import BYTES, FOLDED, SPACE, Spans

_LETTER, _DIGIT, _SIGN, _SPACE = 1, 2, 3, 0
_KIND = np.full(256, _SIGN, np.uint8)
_KIND[[*range(65, 91), *range(97, 123), *range(128, 256)]] = _LETTER
_KIND[48:58] = _DIGIT
_KIND[SPACE] = _SPACE


def lexemes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the lexemes in ``data``, and each text's first one (with the end of the last)."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(at), np.int64)
    kind = _KIND[data]
    new = np.concatenate(([True], kind[1:] != kind[:-1])) | (kind == _DIGIT)
    new[at[at < len(data)]] = True
    high = data >= 128
    sign = kind == _SIGN
    context = data == 39
    context[:-1] |= (data[:-1] == 60) & (data[1:] == 124) | sign[:-1] & high[1:] | high[:-1] & sign[1:]
    if context.any():
        space = kind == _SPACE
        edge = space.copy()
        edge[1:] |= space[:-1]
        edge[at[at < len(data)]] = True  # every run between white space starts here
        begins = np.flatnonzero(edge)
        held = np.logical_or.reduceat(context, begins)
        new &= edge | ~np.repeat(held, np.diff(np.append(begins, len(data))))
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(data))
    words = kind[starts] != _SPACE
    starts, ends = starts[words], ends[words]
    return starts, ends, np.searchsorted(starts, at)


class Known:
    """Numbers by 64-bit key, found for whole arrays at once (a hash table with open addressing)."""

    def __init__(self, bits: int = 16):
        self.count, self.keys, self.values = 0, np.zeros(1 << bits, np.uint64), np.zeros(1 << bits, np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Their numbers; -1 where a key is new.  Keys aren't 0."""
        mask = np.uint64(len(self.keys) - 1)
        out, open_keys, place = np.full(len(keys), -1), np.arange(len(keys)), keys & mask
        while len(open_keys):
            there = self.keys[place]
            hit = there == keys[open_keys]
            out[open_keys[hit]] = self.values[place[hit]]
            on = ~hit & (there != 0)
            open_keys, place = open_keys[on], (place[on] + np.uint64(1)) & mask
        return out

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Distinct new keys."""
        self.count += len(keys)
        if self.count * 2 > len(self.keys):
            old = self.keys != 0
            keys, values = np.concatenate((self.keys[old], keys)), np.concatenate((self.values[old], values))
            size = 1 << int(4 * self.count - 1).bit_length()
            self.keys, self.values = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        mask = np.uint64(len(self.keys) - 1)
        place = keys & mask
        while len(keys):
            free = self.keys[place] == 0
            self.keys[place[free]] = keys[free]
            won = self.keys[place] == keys
            self.values[place[won]] = values[won]
            keys, values, place = keys[~won], values[~won], (place[~won] + np.uint64(1)) & mask


#: Lexemes that a task remembers; it starts anew beyond that.
REMEMBER = 2_000_000


class Memory:
    """What ``learn`` says of each lexeme, one number each, remembered for the rest of a task."""

    def __init__(self, learn: Callable[[list[str]], np.ndarray], forget: Callable[[], None] = lambda: None):
        self.learn, self.forget, self.known = learn, forget, Known()

    def numbers(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        keys = Spans(FOLDED[data]).hash(starts, ends)
        special = np.zeros(len(data) + 1, np.int64)
        special[1:-1] = np.cumsum((data[:-1] == 60) & (data[1:] == 124))
        special = np.flatnonzero(special[np.maximum(ends - 1, starts)] > special[starts]) if len(data) else starts
        if len(special):  # <|...|> can be a special token, for which case counts
            keys[special] = Spans(BYTES[data]).hash(starts[special], ends[special]) ^ np.uint64(2)
        keys |= np.uint64(1)
        if self.known.count > REMEMBER:
            self.known = Known()
            self.forget()
        out = self.known.find(keys)
        new = np.flatnonzero(out < 0)
        if len(new):
            fresh, first = np.unique(keys[new], return_index=True)
            raw = data.tobytes()
            self.known.add(fresh, self.learn([raw[starts[i]:ends[i]].decode() for i in new[first]]))
            out[new] = self.known.find(keys[new])
        return out
