"""Segments of customers who buy alike, by k-means over how often they buy and how much they spend."""

from __future__ import annotations

from math import dist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranks import checkpoint_dir
from .purchases import SALES, feed_rows

SEGMENTS = 8
#: Centres have settled when none moves farther, in standard deviations.
SETTLED = 0.004
AXES = ("x", "y", "z")


def _squares(centres: list[tuple[float, ...]]) -> Column:
    """Squared distances of a point to all centres."""
    return F.array(*[sum((F.col(a) - F.lit(v)) ** 2 for a, v in zip(AXES, c, strict=True)) for c in centres])


def _nearest(centres: list[tuple[float, ...]]) -> Column:
    squares = _squares(centres)
    return F.array_position(squares, F.array_min(squares)).cast("int")


def _drawn(points: DataFrame, centres: list[tuple[float, ...]]) -> tuple[float, ...] | None:
    """A point drawn with a chance in proportion to its squared distance from the centres, None if all lie on one.

    Each point's distance is divided by an exponential variate made from its id; the largest quotient wins.
    """
    uniform = (F.xxhash64("id", F.lit(len(centres))) / F.lit(2.0**64) + 0.5) * (1 - 1e-9) + 1e-10
    far = F.array_min(_squares(centres)) if centres else F.lit(1.0)
    best = points.select(*AXES, far.alias("far"), (far / -F.log(uniform)).alias("order")).where("far > 0").agg(
        F.max_by(F.struct(*AXES), "order").alias("point")).first()["point"]
    return None if best is None else tuple(best)


def cluster(points: DataFrame, segments: int = SEGMENTS) -> list[tuple[float, ...]]:
    """Centres of k-means over ``id, x, y, z``; fewer than ``segments`` only if there are fewer different points.

    Each pass brings one row for each segment to the driver.
    """
    centres: list[tuple[float, ...]] = []
    while len(centres) < segments and (point := _drawn(points, centres)):
        centres.append(point)
    while centres:
        means = {r[0]: tuple(r[1:]) for r in points.groupBy(_nearest(centres)).agg(*[F.avg(a) for a in AXES]).collect()}
        moved = [means.get(i + 1) for i in range(len(centres))]
        if None not in moved and max(map(dist, centres, moved)) <= SETTLED:
            break
        # A segment that lost all its points starts again elsewhere.
        centres = [m or _drawn(points, [c for c in moved if c]) or c for m, c in zip(moved, centres, strict=True)]
    return centres


def customer_segments(spark: SparkSession, root: str, segments: int = SEGMENTS) -> DataFrame:
    """All buying customers with their orders, what they spent and their segment, numbered from 1.

    Returns ``customer_sk, orders, store_spent, web_spent, segment``.
    """
    sold = feed_rows(spark, root, SALES, "customer", "order", "paid").where("customer IS NOT NULL")
    orders = sold.groupBy("customer", "channel", "order").agg(F.sum("paid").alias("paid"))
    spent = lambda channel: F.coalesce(F.sum(F.when(F.col("channel") == channel, F.col("paid"))), F.lit(0)).cast("decimal(20,2)")
    customers = orders.groupBy(F.col("customer").alias("customer_sk")).agg(
        F.count("order").alias("orders"), spent("store").alias("store_spent"), spent("web").alias("web_spent"))
    checkpoint_dir(spark)
    customers = customers.checkpoint()  # read again in every pass
    raw = {a: F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))) for a, c in zip(AXES, ("orders", "store_spent", "web_spent"), strict=True)}
    scale = customers.agg(*[f(v).alias(f"{a}_{f.__name__}") for a, v in raw.items() for f in (F.avg, F.stddev_pop)]).first()
    scaled = customers.select("*", *[
        ((v - F.lit(scale[f"{a}_avg"])) / F.lit(scale[f"{a}_stddev_pop"]) if scale[f"{a}_stddev_pop"] else F.lit(0.0)).alias(a)
        for a, v in raw.items()])
    centres = cluster(scaled.select(F.col("customer_sk").alias("id"), *AXES), segments)
    segment = _nearest(centres) if centres else F.lit(None).cast("int")
    return scaled.select("customer_sk", "orders", "store_spent", "web_spent", segment.alias("segment"))
