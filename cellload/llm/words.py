"""Words of many texts at once, as 64-bit hashes.

A word is a run of characters other than space and the five control
characters tab to carriage return.  Texts arrive as Arrow columns; their bytes
are hashed in blocks with a running polynomial, so any span of a block has a
hash in constant time and no Python object is made per word.  Equal spans
have equal hashes.  Different ones differ but for a chance of about 2**-64 a
pair; long spans, where a polynomial can be made to collide, are hashed anew.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash

#: A block's hashes and sums take some eighty times as much memory while it is worked on.
BLOCK_BYTES = 1 << 18
LONG_WORD = 256

_STEP = 0xD1342543DE82EF95
_U64 = np.uint64
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * _U64(2) + _U64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads them evenly."""
    x = x ^ (x >> _U64(30))
    x = x * _U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U64(27))
    x = x * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.cumprod(np.full(n, _STEP, np.uint64))
    down = np.cumprod(np.full(n, pow(_STEP, -1, 2**64), np.uint64))
    return up, down


class WordBlock:
    """Some consecutive texts of a batch.

    ``first`` is the first text's row; ``bounds`` are the texts' byte offsets;
    ``starts``, ``ends`` and ``hashes`` describe the words, and text i's words
    are those from ``offsets[i]`` to ``offsets[i + 1]``.
    """

    def __init__(self, first: int, data: np.ndarray, bounds: np.ndarray, lower: bool, gaps: np.ndarray = SPACE):
        self.first, self.raw, self.bounds = first, data, bounds
        self.data = _LOWER[data] if lower else data
        n = len(data)
        size = max(BLOCK_BYTES * 2, 1 << max(n, 1).bit_length())
        up, self._down = _powers(size)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * up[:n], out=self._sums[1:])
        self.in_word = ~gaps[data]
        edge = np.zeros(n + 1, bool)
        edge[bounds] = True
        before = np.empty(n, bool)
        after = np.empty(n, bool)
        if n:
            before[0], before[1:] = False, self.in_word[:-1]
            after[-1], after[:-1] = False, self.in_word[1:]
        self.starts = np.flatnonzero(self.in_word & (~before | edge[:n]))
        self.ends = np.flatnonzero(self.in_word & (~after | edge[1:])) + 1
        self.hashes = self.span_hashes(self.starts, self.ends)
        self.offsets = np.searchsorted(self.starts, bounds)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of byte spans; equal bytes give equal hashes wherever they stand."""
        if not len(starts):
            return np.zeros(0, np.uint64)
        length = ends - starts
        found = mix((self._sums[ends] - self._sums[starts]) * self._down[starts] + length.astype(np.uint64))
        for i in np.flatnonzero(length > LONG_WORD):
            found[i] = xxhash.xxh3_64_intdigest(self.data[starts[i]:ends[i]].tobytes())
        return found

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Per text, the number of its bytes that are flagged."""
        sums = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]


def word_blocks(texts: pa.Array, lower: bool = False, gaps: np.ndarray = SPACE,
                block_bytes: int = BLOCK_BYTES) -> Iterator[WordBlock]:
    """Blocks of whole texts, about ``block_bytes`` each; a null text is empty.

    ``gaps`` flags the bytes that part words.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = int(np.searchsorted(offsets, offsets[at] + block_bytes, "right")) - 1
        to = min(max(to, at + 1), len(texts))
        lo = offsets[at]
        yield WordBlock(at, data[lo:offsets[to]], offsets[at:to + 1] - lo, lower, gaps)
        at = to


def windows(block: WordBlock, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text (row in the block) and first word of every run of ``size`` words.

    Runs never cross texts; a text with fewer words, but at least one, gives
    one run of all its words.
    """
    words, offsets = block.hashes, block.offsets
    counts = np.diff(offsets)
    text = np.repeat(np.arange(len(counts)), counts)
    n = len(words)
    place = np.arange(n) - offsets[:-1][text]
    value = mix(words + _U64(1))
    whole = place + size <= counts[text]
    short = (place == 0) & (counts[text] < size)
    for i in range(1, size):
        later = np.zeros(n, np.uint64)
        if i < n:
            later[:-i] = words[i:]
            later[np.flatnonzero(place + i >= counts[text])] = 0
        value = mix(value * _U64(_STEP) + later)
    keep = whole | short
    return value[keep], text[keep], np.flatnonzero(keep)
