"""Short codes for vectors: product quantisation fitted in whole numbers.

Each component x becomes the integer floor(1024 * x) and each vector is cut into
four equal parts.  A part is replaced by the number of the nearest entry in
that part's codebook of up to 256 entries, so a vector becomes four bytes.
Integers make the codebooks the same on any number of machines.

The nearest entry is found with a geometric near-neighbour access tree: a node
holds a few split points and, for every split point and every subtree, the range of
distances between them.  A query's distances to the split points then rule out
whole subtrees.  Distances are rounded outward to integers and a subtree is only left
out if it is strictly farther than the best entry so far, so entries that tie
are all compared by their exact squared distance; the lowest number wins.

Vectors that are null or hold a null or non-finite component have no code and are
left out.  Repeated rows are coded as often as they occur.  An empty table gives an
empty result.  Vectors of several lengths can't share codebooks and raise a
``ValueError``, as do components so large that a squared distance fits no long.
Other columns are ignored, whatever their names.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import stored

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Split points of a node; a set of entries no larger than twice that isn't split.
SPLITS = 12
#: Vectors compared at once.
BLOCK = 4096


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two integer arrays."""
    reach = int(max(np.abs(a).max(initial=0), np.abs(b).max(initial=0)))
    bound = max(a.shape[1], 1) * (2 * reach) ** 2
    if bound >= 2**62:
        raise ValueError(f"vector components up to {reach / SCALE:.3g} are too large for exact distances")
    if bound < 2**53:  # doubles add such integers exactly, and faster
        a, b = a.astype(np.float64), b.astype(np.float64)
    return ((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)).astype(np.int64)


def root_down(x: np.ndarray) -> np.ndarray:
    """Largest integers whose squares don't exceed ``x``."""
    r = np.sqrt(x.astype(np.float64)).astype(np.int64)
    r -= r * r > x
    return r + ((r + 1) * (r + 1) <= x)


def root_up(x: np.ndarray) -> np.ndarray:
    """Smallest integers whose squares reach ``x``."""
    r = root_down(x)
    return r + (r * r < x)


@dataclass
class Node:
    """``points`` are compared with every query that arrives here.

    The distances from point i to all entries below child c lie between
    ``low[i, c]`` and ``high[i, c]``.
    """

    points: np.ndarray
    children: list[Node]
    low: np.ndarray | None = None
    high: np.ndarray | None = None


def build_tree(entries: np.ndarray, members: np.ndarray | None = None) -> Node:
    """Tree over the rows of ``entries`` (or those numbered in ``members``, ascending)."""
    members = np.arange(len(entries)) if members is None else members
    if len(members) <= 2 * SPLITS:
        return Node(members, [])
    # Each next split point is the entry farthest from those before it.
    chosen = [0]
    nearest = squared_distances(entries[members], entries[members[:1]])[:, 0]
    while len(chosen) < SPLITS:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, squared_distances(entries[members], entries[members[chosen[-1:]]])[:, 0])
    points = members[np.unique(chosen)]
    rest = np.setdiff1d(members, points)
    apart = squared_distances(entries[points], entries[rest])
    home = apart.argmin(0)
    groups = [np.flatnonzero(home == i) for i in np.unique(home)]
    return Node(points, [build_tree(entries, rest[g]) for g in groups],
                np.stack([root_down(apart[:, g].min(1)) for g in groups], 1),
                np.stack([root_up(apart[:, g].max(1)) for g in groups], 1))


class NearestEntry:
    """Finds each query's nearest entry, the lowest number among equally near ones."""

    def __init__(self, entries: np.ndarray):
        self.entries, self.tree = entries, build_tree(entries)

    def find(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry and its squared distance for each row."""
        number = np.full(len(queries), len(self.entries))
        distance = np.full(len(queries), np.iinfo(np.int64).max)
        self._visit(self.tree, queries, np.arange(len(queries)), number, distance)
        return number, distance

    def _visit(self, node: Node, queries, rows, number, distance) -> None:
        apart = squared_distances(queries[rows], self.entries[node.points])
        place = apart.argmin(1)  # the first, so the lowest number, of equally near points
        found, near = node.points[place], apart[np.arange(len(rows)), place]
        better = (near < distance[rows]) | (near == distance[rows]) & (found < number[rows])
        number[rows[better]], distance[rows[better]] = found[better], near[better]
        if not node.children:
            return
        down, up = root_down(apart), root_up(apart)
        gaps = np.stack([np.maximum(down - node.high[:, c], node.low[:, c] - up).max(1)
                         for c in range(len(node.children))], 1)
        first = gaps.argmin(1)  # the likeliest subtree first: what it finds rules out others
        for turn in (True, False):
            for c, child in enumerate(node.children):
                open_ = ((first == c) == turn) & (gaps[:, c] <= root_up(distance[rows]))
                if open_.any():
                    self._visit(child, queries, rows[open_], number, distance)


@dataclass(frozen=True)
class Codebooks:
    """``entries[p]``: the codebook of part p, one integer row for each entry."""

    entries: np.ndarray

    def sha256(self) -> str:
        """Digest of all components as decimal text, by part, entry and place, comma-joined."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    good = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector.cast("array<double>"), good), F.lit(False))


def _whole(vectors: pa.Array, length: int) -> np.ndarray:
    """Vectors as integers, cut into parts: (part, vector, place)."""
    sizes = vectors.value_lengths().to_numpy()
    if (sizes != length).any():
        raise ValueError(f"vectors of {length} and {sizes[sizes != length][0]} components can't share codebooks")
    scaled = np.floor(vectors.flatten().to_numpy().astype(np.float64) * SCALE)
    if np.abs(scaled).max(initial=0) >= 2**31:
        raise ValueError("vector components are too large for exact distances")
    return scaled.astype(np.int64).reshape(len(vectors), PARTS, length // PARTS).transpose(1, 0, 2)


def _blocks(batches, column: int, length: int):
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK)
            yield part, _whole(part.column(column), length)


def fit_codebooks(vectors: DataFrame, vector: str, order: str, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """Codebooks for the ``vector`` column, from all rows.

    They start as the parts of the ``entries`` vectors with the smallest ``order``.
    Each round assigns every part to its nearest entry and moves the entry to the
    rounded-down mean of its parts.  Tasks send sums, so the driver receives one row for each entry.
    """
    good = vectors.where(usable(F.col(vector))).select(
        F.col(order).alias("n"), F.col(vector).cast("array<double>").alias("v"))
    first = [r.v for r in good.orderBy(F.asc_nulls_last("n"), "v").limit(entries).collect()]
    length = len(first[0]) if first else 0
    if length % PARTS:
        raise ValueError(f"{length} components can't be cut into {PARTS} equal parts")
    books = _whole(pa.array(first, pa.list_(pa.float64())), length) if first else np.zeros((PARTS, 0, 0), np.int64)
    width = length // PARTS
    names = [f"s{i}" for i in range(width)]
    rows = good.select("v")
    for _ in range(rounds if width else 0):
        def add_up(batches, books=books):
            finders = [NearestEntry(b) for b in books]
            sums, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
            for _, parts in _blocks(batches, 0, length):
                for p, finder in enumerate(finders):
                    number, _ = finder.find(parts[p])
                    np.add.at(sums[p], number, parts[p])
                    counts[p] += np.bincount(number, minlength=len(counts[p]))
            part, entry = np.nonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (part, entry, counts[part, entry], *sums[part, entry].T)],
                                             ["part", "entry", "n", *names])

        sums = rows.mapInArrow(add_up, ", ".join(f"{c} long" for c in ("part", "entry", "n", *names)))
        books = books.copy()
        for row in sums.groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in ("n", *names)]).collect():
            books[row.part, row.entry] = [row[c] // row.n for c in names]
    return Codebooks(books)


def encode_vectors(vectors: DataFrame, codebooks: Codebooks, keep: list[str], vector: str = "embedding") -> DataFrame:
    """``keep`` columns, ``code`` (two hex digits for each part) and ``error``, the squared distance to what the code stands for."""
    rows = vectors.where(usable(F.col(vector))).select(*keep, F.col(vector).cast("array<double>").alias("_coded_vector"))
    kept, books = len(rows.columns) - 1, codebooks.entries
    length = PARTS * books.shape[2]

    def encode(batches):
        finders = [NearestEntry(b) for b in books]
        for batch, parts in _blocks(batches, kept, length):
            found = [finder.find(part) for finder, part in zip(finders, parts, strict=True)]
            codes = np.stack([number for number, _ in found], 1).astype(np.uint8).tobytes().hex()
            step = 2 * PARTS
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:kept], pa.array([codes[i:i + step] for i in range(0, len(codes), step)], pa.string()),
                 pa.array(sum(distance for _, distance in found))], [*batch.schema.names[:kept], "code", "error"])

    head = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:kept])
    return rows.mapInArrow(encode, f"{head}, code string, error long")


def compress_vectors(vectors: DataFrame) -> DataFrame:
    """Codes of all usable vectors and how well they stand for each label's vectors.

    Takes ``vec_id, embedding, label``.  Returns ``vec_id, code, error,
    label_error`` (the error of all vectors with that label, null being a label
    of its own) and ``codebooks_sha256``.
    """
    codebooks = fit_codebooks(vectors, "embedding", "vec_id")
    coded = stored(encode_vectors(vectors, codebooks, ["vec_id", "label"]), "vector-codes")
    labels = stored(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks.sha256()).alias("codebooks_sha256"))
