"""Groups of near-duplicate documents, found by SetSketch registers and checked on full sets.

A document's set is its distinct runs of five words, lower-cased in A-Z.  Each
of 128 registers keeps the smallest exponentially distributed hash of the set,
on a truncated logarithmic scale: equal registers show overlap, and registers
of two sets merge by their maximum.  Four registers form a band, and documents
that agree in a band share a bucket.

Two documents of similarity 0.75 miss each other in all 32 bands about five
times in a million.  Of those that meet, the registers' joint likelihood rules
out clearly different ones and full sets decide the rest.

Documents with the same set are one class from the start.  In a bucket, all
members are compared with one pivot, which settles a large group of copies in
one pass; then the members still outside the bucket's main component become
pivots in turn, more in each pass.  It ends when every two members of a bucket either are in one
component or have been compared, so no pair of a bucket is passed over and no
bucket is ever expanded into all its pairs.

What two sets of sizes x and y have in common is at most the runs of x that occur
in any other set.  So a document with u such runs can only be similar to sets of
at most (7u - 3x) / 3 runs, its reach.  In a large group of edited copies most
members that are not similar to the original have too many runs of their own to
be similar to any other copy, and leave the bucket without a comparison.  For
the rest, counts of such runs in 64 parts bound what a pair has in common, and
only pairs that could be similar are formed.

A document with fewer than five words has one run, all its words.  A null text
or one without words has an empty set and links with nothing.  Ids should be
unique; rows that repeat an id get the same answer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrow_maps import joined, map_texts
from .components import connected_components, relabelled
from .shared import stored
from .words import WordBlock, mix, windows, word_blocks

RUN_WORDS = 5
SIMILAR_PERCENT = 75
REGISTERS, BAND = 128, 4
PIVOTS, PARTS = 16, 64
#: SetSketch parameters: base of the scale, rate of the hashes, largest register.
BASE, RATE, LARGEST = 1.001, 20.0, 2**16 - 1
#: Pairs estimated below this are at least seven standard errors short of 0.75.
SURELY_DIFFERENT = 0.48

MEMBER = ["bucket", "doc_id", "weight", "size", "reach"]

_U64 = np.uint64
_FACTORS = np.random.default_rng(3).integers(0, 2**63, REGISTERS, dtype=np.uint64) * _U64(2) + _U64(1)
SKETCH = "n_shingles long, set_a long, set_b long, bands array<long>"


def _sets(block: WordBlock) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed runs of every text, in the order of texts, and each one's text."""
    hashes, text, _ = windows(block, RUN_WORDS)
    _, first = np.unique(hashes ^ mix(text.astype(np.uint64) + _U64(1)), return_index=True)
    first = first[np.argsort(text[first], kind="stable")]
    return hashes[first], text[first]


def _sketch(block: WordBlock) -> list[np.ndarray]:
    hashes, text = _sets(block)
    sizes = np.bincount(text, minlength=len(block))
    full = np.flatnonzero(sizes)
    starts = (np.cumsum(sizes) - sizes)[full]
    sums = np.zeros((2, len(block)), np.uint64)
    registers = np.zeros((len(block), REGISTERS), np.uint16)
    if len(full):
        for row, salt in zip(sums, (1, 2), strict=True):
            row[full] = np.add.reduceat(mix(hashes + _U64(salt)), starts)
        least = np.empty((len(full), REGISTERS), np.uint64)
        for i, factor in enumerate(_FACTORS):
            least[:, i] = np.minimum.reduceat(hashes * factor, starts)
        value = -np.log1p(-np.minimum((least.astype(float) + 1) / 2.0**64, 1 - 1e-16)) / RATE
        registers[full] = np.clip(np.floor(1 - np.log(value) / np.log(BASE)), 0, LARGEST)
    return [sizes, sums[0].view(np.int64), sums[1].view(np.int64), registers.view(np.int64)]


def sketch_texts(documents: DataFrame) -> DataFrame:
    """``doc_id``, set size, a 128-bit sum of the set, and the registers packed by band."""

    def step(texts):
        sizes, a, b, bands = joined([_sketch(x) for x in word_blocks(texts, lower=True)])
        offsets = np.arange(len(bands) + 1, dtype=np.int32) * bands.shape[1]
        return [sizes, a, b, pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.ravel()))]

    return map_texts(documents, "text", ["doc_id"], SKETCH, lambda: step)


def full_sets(documents: DataFrame) -> DataFrame:
    """``doc_id`` and its whole set, sorted 64-bit hashes as bytes."""

    def step(texts):
        out = []
        for block in word_blocks(texts, lower=True):
            hashes, text = _sets(block)
            edges = np.searchsorted(text, np.arange(len(block) + 1))
            out += [np.sort(hashes[a:b]).tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
        return [pa.array(out, pa.binary())]

    return map_texts(documents, "text", ["doc_id"], "runs binary", lambda: step)


def estimate_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of pairs, given their registers (a row each) and set sizes."""
    more, less = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    same = a.shape[1] - more - less
    u = (size_a / (size_a + size_b))[:, None]
    grid = np.linspace(0, 1, 101)[None, :] * np.minimum(u / (1 - u), (1 - u) / u)
    chance = lambda x: -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)
    p, q = chance(u - (1 - u) * grid), chance((1 - u) - u * grid)
    tiny = 1e-12
    likely = more * np.log(p + tiny) + less * np.log(q + tiny) + same * np.log(np.maximum(1 - p - q, 0) + tiny)
    return np.take_along_axis(grid, likely.argmax(1)[:, None], 1)[:, 0]


def _side(marks: DataFrame, name: str, columns: list[str]) -> DataFrame:
    return marks.select(F.col("doc_id").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in columns])


def _likely(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """``pairs`` (``a, b``) without those whose registers show them to be different."""

    def likely(batches):
        for batch in batches:
            if batch.num_rows:
                a, b = (batch.column(i).flatten().to_numpy().view(np.uint16).reshape(batch.num_rows, -1) for i in (3, 5))
                size = [batch.column(i).to_numpy().astype(float) for i in (2, 4)]
                yield batch.select([0, 1]).filter(pa.array(estimate_similarity(a, b, *size) >= SURELY_DIFFERENT))

    marks = ["n_shingles", "bands"]
    found = pairs.join(_side(sketches, "a", marks), "a").join(_side(sketches, "b", marks), "b")
    found = found.select("a", "b", "n_shingles_a", "bands_a", "n_shingles_b", "bands_b")
    return stored(found.mapInArrow(likely, "a long, b long"), "likely-pairs")


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those pairs (``a, b``) whose full sets are similar enough."""

    def alike(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= SIMILAR_PERCENT * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    found = pairs.join(_side(sets, "a", ["runs"]), "a").join(_side(sets, "b", ["runs"]), "b")
    return stored(found.select("a", "b", "runs_a", "runs_b").mapInArrow(alike, "a long, b long"), "similar-pairs")


def _reach(size: str, shared: str) -> Column:
    """Runs that another set can have at most, to be similar to one of ``size`` runs, ``shared`` of them not its own.

    It solves ``100 * shared >= 75 * (size + other - shared)`` for ``other``.
    """
    most = (100 + SIMILAR_PERCENT) * F.col(shared) - SIMILAR_PERCENT * F.col(size)
    return F.floor(most / SIMILAR_PERCENT)


def _profiles(sets: DataFrame) -> DataFrame:
    """``doc_id, shared, parts``: how many runs of a document occur in another one of ``sets``, in all and by 64 parts.

    Parts are remainders of the runs' hashes.  Two sets have at most the sum over parts of
    the smaller count in common.
    """

    def spread(batches):
        for batch in batches:
            for doc_id, value in zip(batch.column(0), batch.column(1), strict=True):
                runs = np.frombuffer(value.as_buffer(), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(runs), pa.array(np.full(len(runs), doc_id.as_py()))], ["run", "doc_id"])

    def count(batches):
        for batch in batches:
            parts = []
            for runs, own in zip(batch.column(1), batch.column(2), strict=True):
                counts = np.bincount(np.frombuffer(runs.as_buffer(), np.uint64) % _U64(PARTS), minlength=PARTS)
                if own.is_valid:
                    own = own.values.to_numpy().view(np.uint64)
                    counts -= np.bincount(own % _U64(PARTS), minlength=PARTS)
                parts.append(counts)
            shared = pa.array([int(c.sum()) for c in parts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), shared, pa.array(parts, pa.list_(pa.int32()))], ["doc_id", "shared", "parts"])

    runs = sets.select("doc_id", "runs").mapInArrow(spread, "run long, doc_id long")
    lone = runs.groupBy("run").agg(F.count(F.lit(1)).alias("times"), F.min("doc_id").alias("doc_id")).where("times = 1")
    own = stored(lone.groupBy("doc_id").agg(F.collect_list("run").alias("own")), "own-runs")
    return sets.join(own, "doc_id", "left").select("doc_id", "runs", "own").mapInArrow(
        count, "doc_id long, shared long, parts array<int>")


def _within_reach(members: DataFrame, profiles: DataFrame) -> DataFrame:
    """``members`` with the reach that their own runs leave them, less those that reach nobody in their bucket."""
    members = members.drop("reach").join(profiles.select("doc_id", "shared"), "doc_id")
    members = stored(members.withColumn("reach", _reach("size", "shared")).select(*MEMBER), "reaching-members")
    others = members.groupBy(F.col("bucket").alias("other_bucket"), F.col("size").alias("other_size")).agg(
        F.max("reach").alias("other_reach"))
    near = F.expr("bucket = other_bucket and other_size <= reach and size <= other_reach")
    return stored(members.join(others, near, "left_semi"), "members-in-reach")


def _buckets(unique: DataFrame) -> DataFrame:
    """``bucket, doc_id, weight, size, reach`` of all buckets with two members or more.

    ``weight`` adds up the sizes of the document's buckets: the text that the
    others of a group were copied from agrees with more of them than they do
    among themselves.
    """
    rows = unique.select("doc_id", "n_shingles", F.posexplode("bands").alias("band", "value"))
    rows = rows.select(F.xxhash64("band", "value").alias("bucket"), "doc_id", F.col("n_shingles").alias("size"))
    crowded = stored(rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("crowd")).where("crowd > 1"), "buckets")
    members = stored(rows.join(crowded, "bucket"), "bucket-members")
    weights = members.groupBy("doc_id").agg(F.sum("crowd").alias("weight"))
    members = members.join(weights, "doc_id").withColumn("reach", _reach("size", "size"))
    return stored(members.select(*MEMBER), "weighted-members")


def link_similar(documents: DataFrame, unique: DataFrame) -> DataFrame:
    """``id, component`` of all documents in ``unique`` that share a bucket with another."""
    members = _buckets(unique)
    ids = stored(members.select("doc_id").distinct(), "candidates")
    sketches = stored(unique.join(ids, "doc_id", "left_semi").select("doc_id", "n_shingles", "bands"), "candidate-sketches")
    sets = stored(full_sets(documents.select("doc_id", "text").join(ids, "doc_id", "left_semi")), "candidate-sets")
    labels = ids.select(F.col("doc_id").alias("id"), F.col("doc_id").alias("component"))
    profiles, pivots_each = None, 1
    while True:
        now = members.join(labels.withColumnRenamed("id", "doc_id"), "doc_id").select(*MEMBER, "component")
        sizes = now.groupBy("bucket", "component").count()
        unsettled = stored(sizes.groupBy("bucket").agg(
            F.max(F.struct("count", "component"))["component"].alias("main"), F.count(F.lit(1)).alias("parts"),
        ).where("parts > 1").drop("parts"), "unsettled-buckets")
        if unsettled.isEmpty():
            break
        now = stored(now.join(unsettled, "bucket"), "unsettled-members")
        if pivots_each > 1 and profiles is None:
            unsettled_sets = sets.join(now.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
            profiles = stored(_profiles(stored(unsettled_sets, "unsettled-sets")), "profiles")
            members = _within_reach(now.select(*MEMBER), profiles)
            continue
        # The same document is the pivot of all its buckets where it can be, so that pairs recur and merge.
        order = F.xxhash64("doc_id", F.lit(5))
        pivots = now.where(F.lit(profiles is None) | (F.col("component") != F.col("main"))).groupBy("bucket", F.pmod(order, F.lit(pivots_each)).alias("turn")).agg(
            F.min(F.struct(-F.col("weight"), order.alias("order"), "doc_id", "component", "size", "reach")).alias("pivot"))
        pivots = stored(pivots.select("bucket", F.col("pivot.doc_id").alias("pivot"), *[
            F.col(f"pivot.{c}").alias(f"pivot_{c}") for c in ("component", "size", "reach")]), "pivots")
        possible = F.expr("component <> pivot_component and size <= pivot_reach and pivot_size <= reach")
        left, right = now, pivots
        if profiles is not None:
            left = now.join(profiles.select("doc_id", "parts"), "doc_id")
            right = pivots.join(profiles.select(F.col("doc_id").alias("pivot"), F.col("parts").alias("pivot_parts")), "pivot")
            common = F.aggregate(F.zip_with("parts", "pivot_parts", lambda x, y: F.least(x, y)), F.lit(0), lambda total, x: total + x)
            possible &= (100 + SIMILAR_PERCENT) * common.cast("long") >= SIMILAR_PERCENT * (F.col("size") + F.col("pivot_size"))
        pairs = left.join(right, "bucket").where(possible)
        pairs = pairs.select(F.least("doc_id", "pivot").alias("a"), F.greatest("doc_id", "pivot").alias("b")).distinct()
        pairs = stored(pairs, "pairs")
        # Counts by part already left out what registers could.
        new = _similar(_likely(pairs, sketches) if profiles is None else pairs, sets)
        if not new.isEmpty():
            for end in ("a", "b") if pivots_each > 1 else ():
                new = new.join(labels.withColumnRenamed("id", end), end).drop(end).withColumnRenamed("component", end)
            labels = relabelled(labels, connected_components(new))
        # A pivot has met everyone in its bucket that it could be similar to.
        members = now.select(*MEMBER).join(
            pivots.select("bucket", F.col("pivot").alias("doc_id")), ["bucket", "doc_id"], "left_anti")
        pivots_each *= PIVOTS
    return labels


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    ``component_id`` is the smallest id in its group; that document is kept.
    """
    sketches = stored(sketch_texts(documents), "sketches")
    same = ["n_shingles", "set_a", "set_b"]
    classes = stored(sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("class")), "classes")
    classed = stored(sketches.select("doc_id", *same).join(classes, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("class", "doc_id").alias("class")), "class-members")
    firsts = classes.select(F.col("class").alias("doc_id"))
    labels = link_similar(documents, sketches.where("n_shingles > 0").join(firsts, "doc_id", "left_semi"))
    groups = classed.join(labels.withColumnRenamed("id", "class"), "class", "left")
    component = F.coalesce("component", "class")
    return groups.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """One document of every group of near duplicates, with its own columns: that of the smallest id.

    Rows may repeat an id or have none, as each is numbered and compared on its own.  Texts
    without words are in no group; of those, rows with the same id and text are one document.
    """
    numbered = documents.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document"))
    rows = stored(numbered, "numbered-documents")
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), F.col("document.text").alias("text")))
    groups = groups.select(F.col("doc_id").alias("row"), "component_id", (F.col("n_shingles") == 0).alias("wordless"))
    text = F.col("document.text")
    wordless = ~F.coalesce(text.rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    own = rows.select("row", F.col("document.doc_id").alias("doc_id"), F.when(wordless, text).alias("blank"))
    again = F.col("wordless") & F.col("doc_id").isNotNull()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"]
    kept = groups.join(own, "row").groupBy(
        F.when(~again, F.col("component_id")), F.when(again, F.col("doc_id")), F.when(again, F.col("blank"))).agg(first.alias("row"))
    return rows.join(stored(kept.select("row"), "kept-rows"), "row", "left_semi").select("document.*")
