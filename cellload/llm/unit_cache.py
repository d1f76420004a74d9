"""Encode texts unit by unit, remembering the units that recur.

Byte-level tokenizers never join characters across the start of a word, so a
text can be cut before its spaces and each part encoded alone.  A space inside
a longer run of white space is the exception, as such runs become one token;
texts that hold any are cut more carefully.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

REMEMBERED = 1_000_000

_AFTER_GAP = tuple(c + " " for c in " \n\t\r\x0b\x0c\x1c\x1d\x1e\x1f")
_AFTER_WIDE_GAP = re.compile(r"[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000] ")
_SAFE_CUT = re.compile(r"(?<!\s) |(?<=\s) (?=\S)")
_ANY_GAP = r"[ \n\t\r\x0b\x0c\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}] "


def units(text: str) -> list[str]:
    """Parts of a text; all but the first follow a space that belongs to them."""
    if any(gap in text for gap in _AFTER_GAP) or not text.isascii() and _AFTER_WIDE_GAP.search(text):
        return _SAFE_CUT.split(text)
    return text.split(" ")


def unit_table(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Different units of a column of texts, each with its space; the texts as places in them, and where each text ends.

    Null texts are empty.  It cuts as :func:`units` does, without a Python object for each unit.
    """
    texts = pc.fill_null(texts, "")
    gaps = pc.match_substring_regex(texts, _ANY_GAP)
    parts = pc.split_pattern(pc.if_else(gaps, "", texts), " ")
    if pc.any(gaps).as_py():
        careful = pa.array([_SAFE_CUT.split(t) for t in texts.filter(gaps).to_pylist()], parts.type)
        rows, wide = np.arange(len(texts)), gaps.to_numpy(zero_copy_only=False)
        rows[wide] = len(texts) + np.arange(len(careful))
        parts = pa.concat_arrays([parts, careful]).take(pa.array(rows))
    ends = np.cumsum(pc.list_value_length(parts).to_numpy())
    starts = np.concatenate(([0], ends[:-1])).astype(np.int64)
    parts, first = parts.flatten(), np.zeros(ends[-1] if len(ends) else 0, bool)
    first[starts[:len(ends)]] = True
    firsts, rest = (parts.filter(pa.array(kind)).dictionary_encode() for kind in (first, ~first))
    places = np.empty(len(parts), np.int64)
    places[first] = firsts.indices.to_numpy()
    places[~first] = rest.indices.to_numpy().astype(np.int64) + len(firsts.dictionary)
    return pa.concat_arrays([firsts.dictionary, pc.binary_join_element_wise("", rest.dictionary, " ")]), places, ends


def text_blocks(texts: pa.Array, size: int = 8 << 20):
    """Slices of whole texts, about ``size`` bytes each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64))
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, "right")))
        yield texts.slice(at, to - at)
        at = to


class UnitCache:
    """Turns texts into token ids (as bytes, 4 a token) through ``encode_many``.

    ``encode_many`` takes distinct strings and returns their ids as bytes.  At
    most ``REMEMBERED`` units are kept; then the memory starts anew.
    """

    def __init__(self, encode_many: Callable[[list[str]], list[bytes]]):
        self._encode_many, self._known = encode_many, {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        parts = [units(t or "") for t in texts]
        firsts = self._encode_many([p[0] for p in parts])
        known = self._known
        new = {u for p in parts for u in p[1:] if u not in known}
        if new:
            if len(known) + len(new) > REMEMBERED:
                known.clear()
                new = {u for p in parts for u in p[1:]}
            new = list(new)
            known.update(zip(new, self._encode_many([" " + u for u in new]), strict=True))
        return [first + b"".join(map(known.__getitem__, p[1:])) for first, p in zip(firsts, parts, strict=True)]


def small_batches(texts: pa.Array, chars: int = 2_000_000):
    """Lists of whole texts, about ``chars`` characters each."""
    texts = texts.to_pylist()
    lengths = np.cumsum([len(t) if t else 0 for t in texts])
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(lengths, (lengths[at - 1] if at else 0) + chars, "right")))
        yield texts[at:to]
        at = to
