"""Links between vectors of cosine 0.95 or more, by comparing tiles in the order of principal components.

Vectors are scaled to length one and turned so that their components are in
order of variance.  A tree over the leading components groups them into tiles.
Two tiles whose boxes lie too far apart hold no link and never meet.  For the
others, products over the leading components come first; what the rest
can add is at most the product of the two remaining norms, so most pairs are
dropped after a few components.  The survivors' cosines are computed in full,
in double precision, from the vectors as given.

All pairs that can matter are compared, so no link is missed.  Identical
vectors are compared once and counted as often as they occur.

Each tile is written once, to files that the tasks comparing it read; the folder
for them must be mounted.

Null vectors, zero vectors and those with null or non-finite components link
with nothing.  Vectors of different lengths never link with each other.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .hash_arrays import map_array, write_array
from .shared import mounted, new_folder, stored

LEAST_COSINE = 0.95
TILE = 4096
#: Vectors the tree is fitted to; a leaf has at least ``LEAF_SAMPLE`` of them.
TREE_SAMPLE, LEAF_SAMPLE = 50_000, 50
STAGES = (8, 16, 32)
#: Share of a block's pairs up to which they are looked at one by one.
FEW_PAIRS = 0.01
SLACK = 1e-6


def _unit(rows: pa.Array, dims: int) -> np.ndarray:
    x = rows.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dims)
    return x / np.sqrt((x * x).sum(1))[:, None]


def principal_axes(vectors: DataFrame, dims: int) -> np.ndarray:
    """Axes (columns) in order of falling variance, from all of ``vectors`` (``embedding``)."""

    def moments(batches):
        total, n = np.zeros((dims + 1, dims)), 0
        for batch in batches:
            x = _unit(batch.column(0), dims)
            total[:-1] += x.T @ x
            total[-1] += x.sum(0)
            n += len(x)
        values = np.append(total, n)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["at", "value"])

    sums = vectors.select("embedding").mapInArrow(moments, "at long, value double").groupBy("at").agg(F.sum("value"))
    total = np.zeros((dims + 1) * dims + 1)
    for at, value in sums.collect():  # one row for each pair of dimensions
        total[at] = value
    total, n = total[:-1].reshape(dims + 1, dims), max(total[-1], 1)
    mean = total[-1] / n
    return np.linalg.eigh(total[:-1] / n - np.outer(mean, mean))[1][:, ::-1]


def _tree(points: np.ndarray, leaves: int) -> list[tuple[int, float]]:
    """Splits (axis, value) of a complete binary tree, level by level, along the widest axes."""
    splits, groups = [], [points]
    while len(groups) < leaves:
        halves = []
        for g in groups:
            axis = int(np.argmax(g.var(0))) if len(g) else 0
            value = float(np.median(g[:, axis])) if len(g) else 0.0
            splits.append((axis, value))
            halves += [g[g[:, axis] <= value], g[g[:, axis] > value]]
        groups = halves
    return splits


def _leaf(points: np.ndarray, splits: list[tuple[int, float]]) -> np.ndarray:
    at = np.zeros(len(points), np.int64)
    if splits:
        axis, value = np.array([s[0] for s in splits]), np.array([s[1] for s in splits])
        for _ in range(int(math.log2(len(splits) + 1))):
            at = 2 * at + 1 + (points[np.arange(len(points)), axis[at]] > value[at])
    return at - len(splits)


def _leading(m: np.ndarray, k: int) -> np.ndarray:
    """The first ``k`` components and the norm of the rest: the product of two such rows bounds the cosine."""
    rest = np.sqrt(np.einsum("ij,ij->i", m[:, k:], m[:, k:]))
    return np.column_stack((m[:, :k].astype(np.float32), rest.astype(np.float32)))


def _close(a: np.ndarray, b: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of two turned tiles that can reach ``least``, by growing sets of components.

    All pairs of a block are multiplied at once until few are left, and those one by one.  Single
    precision is enough to drop pairs: ``least`` is lowered by more than rounding can take away.
    """
    dims = a.shape[1]
    least -= (dims + 4) * float(np.finfo(np.float32).eps)
    steps = [(_leading(a, k), _leading(b, k)) for k in (*(k for k in STAGES if k < dims), dims)]
    rows, cols = [], []
    for low in range(0, len(a), 512):
        for done, (x, y) in enumerate(steps, 1):
            near = x[low:low + 512] @ y.T >= least
            if np.count_nonzero(near) <= FEW_PAIRS * near.size:
                break
        i, j = np.divmod(np.flatnonzero(near), len(b))  # quicker than nonzero() of a matrix
        i += low
        for x, y in steps[done:]:
            keep = np.einsum("ij,ij->i", x[i], y[j]) >= least
            i, j = i[keep], j[keep]
        rows.append(i)
        cols.append(j)
    return np.concatenate(rows), np.concatenate(cols)


def _joined_rows(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest row that each of ``n`` rows is joined to."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, i, label[j])
        np.minimum.at(new, j, label[i])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _link_classes(vectors: DataFrame, dims: int, n: int, least: float) -> DataFrame:
    """``class, links, component`` of the linked ones among different vectors of one length.

    ``vectors`` are ``vec_id, embedding, mark`` with copies, about ``n`` of them different; a class
    goes by its smallest ``vec_id``.  ``links`` leaves out a vector's own copies.
    """
    spark = vectors.sparkSession
    axes = principal_axes(vectors, dims)
    leaves = 1
    while leaves * TILE < n and leaves * 2 * LEAF_SAMPLE <= TREE_SAMPLE:
        leaves *= 2
    points = np.zeros((0, dims))
    if leaves > 1:
        some = vectors.where(F.pmod("mark", F.lit(-(-n // TREE_SAMPLE))) == 0).select("embedding").distinct()
        sample = some.limit(TREE_SAMPLE).toArrow()
        if sample.num_rows:
            points = _unit(sample.column(0).combine_chunks(), dims) @ axes
    splits = _tree(points, leaves)

    def place(batches):
        for batch in batches:
            leaf = _leaf(_unit(batch.column(1), dims) @ axes, splits)
            yield pa.RecordBatch.from_arrays([pa.array(leaf), *batch.columns], ["leaf", *batch.schema.names])

    kind = vectors.schema["embedding"].dataType.simpleString()
    placed = vectors.select("vec_id", "embedding", "mark").mapInArrow(
        place, f"leaf long, vec_id long, embedding {kind}, mark long")
    counts = {r["leaf"]: r["n"] for r in placed.groupBy("leaf").agg(
        F.approx_count_distinct("mark").alias("n")).collect()}  # a bounded number of leaves
    chunks, first = [], 0
    for leaf, many in sorted(counts.items()):
        chunks.append((leaf, first, -(-many // TILE)))
        first += chunks[-1][2]
    chunks = spark.createDataFrame(chunks, "leaf long, first long, chunks long")
    folder = mounted(new_folder(spark, "tiles"))

    def tile(table: pa.Table) -> pa.Table:
        x = table.column("embedding").combine_chunks()
        turned, number = _unit(x, dims) @ axes, table.column("tile")[0].as_py()
        write_array(folder, number, "vectors", x.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims))
        write_array(folder, number, "links", np.stack([table.column(c).to_numpy() for c in ("class", "copies")]))
        return pa.table({"leaf": [table.column("leaf")[0].as_py()], "tile": [number],
                         "low": [turned.min(0).tolist()], "high": [turned.max(0).tolist()]})

    different = placed.groupBy("leaf", "embedding").agg(
        F.min("vec_id").alias("class"), F.count(F.lit(1)).alias("copies"), F.first("mark").alias("mark"))
    tiled = different.join(F.broadcast(chunks), "leaf").withColumn("tile", F.col("first") + F.pmod("mark", "chunks"))
    tiles = stored(tiled.select("leaf", "tile", "class", "embedding", "copies").groupBy("leaf", "tile").applyInArrow(
        tile, "leaf long, tile long, low array<double>, high array<double>"), "tile-boxes")
    boxes = tiles.select("leaf", F.posexplode(F.arrays_zip("low", "high")).alias("axis", "edge"))
    boxes = boxes.groupBy("leaf", "axis").agg(F.min("edge.low").alias("low"), F.max("edge.high").alias("high")).collect()
    order = sorted(counts)
    at = {leaf: i for i, leaf in enumerate(order)}
    low, high = np.zeros((len(order), dims)), np.zeros((len(order), dims))
    for r in boxes:
        low[at[r["leaf"]], r["axis"]], high[at[r["leaf"]], r["axis"]] = r["low"], r["high"]
    near = []
    for i in range(len(order)):
        gap = np.maximum(np.maximum(low[i:] - high[i], low[i] - high[i:]), 0)
        near += [(order[i], order[i + int(j)]) for j in np.flatnonzero((gap**2).sum(1) <= 2 - 2 * least + SLACK)]
    pairs = spark.createDataFrame(near, "leaf_a long, leaf_b long") if near else spark.createDataFrame(
        [], "leaf_a long, leaf_b long")

    def side(name):
        return tiles.select(*[F.col(c).alias(f"{c}_{name}") for c in ("leaf", "tile")])

    met = pairs.join(side("a"), "leaf_a").join(side("b"), "leaf_b").where("leaf_a < leaf_b or tile_a <= tile_b")

    def compare(batches):
        def read(number):
            x = np.array(map_array(folder, number, "vectors"), float)
            return x, (x / np.sqrt((x * x).sum(1))[:, None]) @ axes, *np.array(map_array(folder, number, "links"))

        for batch in batches:
            for tile_a, tile_b in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                a, turned_a, ids_a, copies_a = read(tile_a)
                b, turned_b, ids_b, copies_b = read(tile_b)
                i, j = _close(turned_a, turned_b, least - SLACK)
                if tile_a == tile_b:
                    i, j = i[i < j], j[i < j]
                keep = np.zeros(len(i), bool)
                for at in range(0, len(i), 100_000):
                    part = slice(at, at + 100_000)
                    x, y = a[i[part]], b[j[part]]
                    keep[part] = (x * y).sum(1) / np.sqrt((x * x).sum(1) * (y * y).sum(1)) >= least
                i, j = i[keep], j[keep]
                if not len(i):
                    continue
                ids = np.concatenate((ids_a, ids_b))
                # Enough links to join what is joined; the rest are only counted.
                to = ids[_joined_rows(len(ids), i, j + len(ids_a))]
                links = np.concatenate((np.bincount(i, copies_b[j], len(ids_a)), np.bincount(j, copies_a[i], len(ids_b)))).astype(np.int64)
                some = links > 0
                yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(links[some]), pa.array(to[some])],
                                                 ["class", "links", "to"])

    # One pair of tiles a task: each is a second of work.  Tasks get the tiles' numbers and read the files,
    # so what is shuffled doesn't grow with the pairs' vectors.
    found = met.select("tile_a", "tile_b").repartition(max(1, min(len(near), 10_000)), "tile_a", "tile_b")
    found = stored(found.mapInArrow(compare, "class long, links long, `to` long"), "vector-links")
    links = found.groupBy("class").agg(F.sum("links").alias("links"))
    joined = connected_components(found.select(F.col("class").alias("a"), F.col("to").alias("b")))
    return stored(links.join(joined.withColumnRenamed("id", "class"), "class", "left"), "class-links")


def link_vectors(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id, embedding``).

    ``n_links`` counts the other vectors linked directly; ``component_id`` is
    the smallest id reachable by links.
    """
    single = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    rows = vectors.select("vec_id", F.col("embedding").cast("array<float>" if single else "array<double>").alias("embedding"))
    sound = F.col("embedding").isNotNull() & ~F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("embedding", lambda x: x != 0)
    # A filter on a column made with the check would run it several times for each vector.
    whole = rows.where(sound).select("vec_id", "embedding", F.xxhash64("embedding").alias("mark"))
    rows = rows.select("vec_id", F.when(sound, F.col("embedding")).alias("embedding"))
    # Two hashes stand for a vector, so that only tiles hold vectors.
    marks = [F.when(F.col("embedding").isNotNull(), F.xxhash64(*salt, "embedding")).alias(name)
             for name, salt in (("mark", []), ("mark_2", [F.lit(1)]))]
    rows = rows.select("vec_id", "embedding", *marks)
    marked = stored(rows.select("vec_id", F.size("embedding").alias("dims"), "mark", "mark_2"), "vector-marks")
    # Vectors of different lengths have no cosine; those of each length are compared by themselves.
    lengths = marked.where("mark is not null").groupBy("dims").agg(F.approx_count_distinct("mark").alias("n")).collect()
    linked = [_link_classes(whole.where(F.size("embedding") == r.dims), r.dims, r.n, least) for r in sorted(lengths)]
    nothing = vectors.sparkSession.createDataFrame([], "class long, links long, component long")
    same = ["dims", "mark", "mark_2"]
    classes = marked.where("mark is not null").groupBy(*same).agg(
        F.min("vec_id").alias("class"), F.count(F.lit(1)).alias("copies"))
    classes = classes.join(reduce(DataFrame.unionByName, linked, nothing), "class", "left").select(
        *same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "class").alias("component"))
    out = marked.join(stored(classes, "vector-classes"), same, "left")
    component = F.coalesce("component", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
