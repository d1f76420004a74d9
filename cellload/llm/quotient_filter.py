"""Counting quotient filters: exact counters of whole numbers in little space.

A number of ``width`` bits is permuted by a bijection that spreads numbers evenly.  Its
leading bits, the quotient, are not stored: they are the place of a run in the
filter.  The rest, the remainder, is stored in full, so no two numbers are ever
confused and each can be read back.  Filters are sorted, so those of many tasks merge
into one by adding up.
"""

from __future__ import annotations

import io

import numpy as np

from .hash_arrays import map_array, write_array

_U64 = np.uint64
_ODD = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F)


def _mask(width: int) -> np.uint64:
    return _U64((1 << width) - 1)


def spread(numbers: np.ndarray, width: int) -> np.ndarray:
    """A bijection of the numbers below 2**width."""
    half = _U64((width + 1) // 2)
    for odd in _ODD:
        numbers = numbers * _U64(odd) & _mask(width)
        numbers = numbers ^ numbers >> half
    return numbers


def gather(numbers: np.ndarray, width: int) -> np.ndarray:
    """Inverse of :func:`spread`."""
    half = _U64((width + 1) // 2)
    for odd in reversed(_ODD):
        numbers = numbers ^ numbers >> half
        numbers = numbers * _U64(pow(odd, -1, 2**64)) & _mask(width)
    return numbers


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the sums of their counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")  # fast where the keys are a few sorted runs
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(counts[order], first)


def _small(values: np.ndarray) -> np.ndarray:
    """The same numbers in the smallest type that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


class QuotientFilter:
    """Counters of spread numbers below 2**width.

    Run q, from ``starts[q]`` to ``starts[q + 1]``, holds the remainders of the
    numbers with quotient q, ascending.
    """

    def __init__(self, width: int, starts: np.ndarray, rests: np.ndarray, counts: np.ndarray):
        self.width, self.starts, self.rests, self.counts = width, starts, rests, counts
        self.rest_bits = width - (len(starts) - 1).bit_length() + 1

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray, width: int) -> QuotientFilter:
        """A filter of sorted, distinct, spread numbers."""
        bits = min(width, max(len(keys).bit_length() - 1, 0))
        runs = cls._quotients(keys, width - bits)
        starts = np.searchsorted(runs, np.arange((1 << bits) + 1, dtype=np.uint64))
        return cls(width, _small(starts), _small(keys & _mask(width - bits)), _small(counts))

    @staticmethod
    def _quotients(keys: np.ndarray, rest_bits: int) -> np.ndarray:
        return keys >> _U64(rest_bits) if rest_bits < 64 else np.zeros(len(keys), np.uint64)

    def __len__(self) -> int:
        return len(self.rests)

    def keys(self, places: np.ndarray | None = None) -> np.ndarray:
        """The spread numbers at ``places`` (default: all), rebuilt from run and remainder."""
        places = np.arange(len(self)) if places is None else places
        runs = np.searchsorted(self.starts, places, "right") - 1
        rests = self.rests[places].astype(np.uint64)
        return rests | runs.astype(np.uint64) << _U64(self.rest_bits) if self.rest_bits < 64 else rests

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Place of each spread number, -1 where it isn't counted."""
        found = np.full(len(keys), -1, np.int64)
        runs = self._quotients(keys, self.rest_bits).astype(np.int64)
        at, stop = self.starts[runs].astype(np.int64), self.starts[runs + 1].astype(np.int64)
        rests, open_ = keys & _mask(self.rest_bits), np.flatnonzero(at < stop)
        while len(open_):
            hit = self.rests[at[open_]] == rests[open_]
            found[open_[hit]] = at[open_[hit]]
            open_ = open_[~hit]
            at[open_] += 1
            open_ = open_[at[open_] < stop[open_]]
        return found

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        for values in (_small(np.diff(self.starts.astype(np.int64))), self.rests, self.counts):
            np.save(out, values)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes, width: int) -> QuotientFilter:
        source = io.BytesIO(data)
        sizes, rests, counts = (np.load(source) for _ in range(3))
        return cls(width, np.concatenate(([0], np.cumsum(sizes, dtype=np.int64))), rests, counts)

    @classmethod
    def merge(cls, filters: list[QuotientFilter]) -> QuotientFilter:
        keys, counts = add_up(np.concatenate([f.keys() for f in filters]),
                              np.concatenate([f.counts.astype(np.int64) for f in filters]))
        return cls.build(keys, counts, filters[0].width)

    def at_least(self, count: int) -> QuotientFilter:
        """The numbers counted ``count`` times or more."""
        keep = np.flatnonzero(self.counts >= count)
        return self.build(self.keys(keep), self.counts[keep], self.width)

    def write(self, folder: str, shard: int) -> None:
        for name in ("starts", "rests", "counts"):
            write_array(folder, shard, name, getattr(self, name))

    @classmethod
    def map(cls, folder: str, shard: int, width: int) -> QuotientFilter:
        """A written filter, mapped into memory."""
        return cls(width, *[map_array(folder, shard, n) for n in ("starts", "rests", "counts")])


class ShardedFilter:
    """Filters that share out spread numbers by their leading bits; keys are plain numbers here.

    ``firsts[s]`` is the number of keys before shard s, so every key has an id:
    its place in the whole.
    """

    def __init__(self, folder: str, bits: int, width: int, firsts: np.ndarray):
        self.folder, self.bits, self.width, self.firsts, self._open = folder, bits, width, firsts, {}

    def __len__(self) -> int:
        return int(self.firsts[-1])

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_open": {}}

    def shard(self, number: int) -> QuotientFilter:
        if number not in self._open:
            self._open[number] = QuotientFilter.map(self.folder, number, self.width - self.bits)
        return self._open[number]

    def ids(self, keys: np.ndarray) -> np.ndarray:
        """Id of each key, -1 where it isn't counted."""
        unique, back = np.unique(spread(keys, self.width), return_inverse=True)
        ids = np.full(len(unique), -1, np.int64)
        for number, part, local in split(unique, self.width, self.bits):
            if self.firsts[number] == self.firsts[number + 1]:
                continue  # nothing was counted there, so it may have no files
            place = self.shard(number).find(local)
            ids[part] = np.where(place >= 0, place + self.firsts[number], -1)
        return ids[back]

    def _by_shard(self, ids: np.ndarray):
        shards = np.searchsorted(self.firsts, ids, "right") - 1
        for number in np.unique(shards).tolist():
            here = np.flatnonzero(shards == number)
            yield number, here, ids[here] - self.firsts[number]

    def counts(self, ids: np.ndarray) -> np.ndarray:
        out = np.zeros(len(ids), np.int64)
        for number, here, places in self._by_shard(ids):
            out[here] = self.shard(number).counts[places]
        return out

    def keys(self, ids: np.ndarray) -> np.ndarray:
        """The keys that ids stand for."""
        out = np.zeros(len(ids), np.uint64)
        for number, here, places in self._by_shard(ids):
            out[here] = self.shard(number).keys(places)
            if self.bits:
                out[here] |= _U64(number << self.width - self.bits)
        return gather(out, self.width)


def split(keys: np.ndarray, width: int, bits: int):
    """Shard, slice and keys within the shard of sorted spread numbers."""
    edges = np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << _U64(width - bits if bits else 0))
    edges = np.append(edges, len(keys))
    for number in np.flatnonzero(np.diff(edges)).tolist():
        part = slice(edges[number], edges[number + 1])
        yield number, part, keys[part] & _mask(width - bits)
