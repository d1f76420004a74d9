"""Sorted arrays of 64-bit hashes in shared files, mapped into memory by tasks.

A store is a folder of shards; shard s holds the keys whose leading bits are s,
so the shards in order are one sorted array.  Each shard has ``keys`` and any
number of value arrays of the same length.  Tasks map the files instead of
loading them: the machine's page cache holds what is in use, once for all
workers.  A file is written under a name of its own and then renamed, so a
repeated or speculative task leaves one whole file.
"""

from __future__ import annotations

import os
import uuid

import numpy as np

_U64 = np.uint64


def shard_of(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys >> _U64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)


def write_array(folder: str, shard: int, name: str, values: np.ndarray) -> None:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"{shard:06d}-{name}.npy")
    part = f"{path}.{uuid.uuid4().hex}"
    with open(part, "wb") as out:
        np.save(out, values)
    os.replace(part, path)


def map_array(folder: str, shard: int, name: str) -> np.ndarray:
    return np.load(os.path.join(folder, f"{shard:06d}-{name}.npy"), mmap_mode="r")


def find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Position of every wanted key in sorted ``keys``, -1 where there is none."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


class HashArrays:
    """Reader of a store; value arrays are looked up by key."""

    def __init__(self, folder: str, bits: int):
        self.folder, self.bits, self._open = folder, bits, {}

    def array(self, shard: int, name: str) -> np.ndarray:
        if (shard, name) not in self._open:
            self._open[shard, name] = map_array(self.folder, shard, name)
        return self._open[shard, name]

    def look_up(self, wanted: np.ndarray, names: dict[str, type]) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Whether each of the sorted ``wanted`` keys is there, and its values (0 if not)."""
        there = np.zeros(len(wanted), bool)
        out = {n: np.zeros(len(wanted), t) for n, t in names.items()}
        edges = np.searchsorted(shard_of(wanted, self.bits), np.arange((1 << self.bits) + 1))
        for shard in np.flatnonzero(np.diff(edges)):
            part = slice(edges[shard], edges[shard + 1])
            at = find(self.array(shard, "keys"), wanted[part])
            hit = at >= 0
            there[part] = hit
            for n in names:
                out[n][part][hit] = self.array(shard, n)[at[hit]]
        return there, out
