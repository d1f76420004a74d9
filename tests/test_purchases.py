import math
import random

import pytest

from cellload.plans import purchases, segments, visits
from cellload.sinks import CellStore
from pyspark.sql import functions as F

from tests.helpers import write_line_table


def _store_sale(day, item, customer, ticket, quantity, paid):
    return "|".join([day, "1", item, customer, *["1"] * 5, ticket, quantity, *["0.00"] * 9, paid, "0.00", "0.00"])


def test_visits_equal_a_walk_over_sorted_clicks(spark):
    r = random.Random(2)
    # User 1 has most clicks; pauses of exactly 3600 and 3601 seconds, midnight, repeats and odd times of day occur.
    clicks = [(1 if r.random() < 0.6 else r.randrange(2, 9), r.randrange(5), r.choice([r.randrange(86400), 86399, 0]),
               r.choice([None, r.randrange(9)]), r.choice([None, None, r.randrange(3)])) for _ in range(600)]
    clicks += [(20, 3, t, 1, None) for t in (100, 3700, 7301, 7301)] + [(21, 1, 90000, None, None)]
    want = []
    for user in sorted({c[0] for c in clicks}):
        visit = []
        own = sorted((c for c in clicks if c[0] == user), key=lambda c: c[1] * 86400 + c[2])
        for c, following in zip(own, [*own[1:], None], strict=True):
            visit.append(c)
            moment = lambda x: x[1] * 86400 + x[2]
            if following is None or moment(following) - moment(c) > 3600:
                want.append((user, moment(visit[0]), moment(c) - moment(visit[0]), len(visit),
                             len({x[3] for x in visit} - {None}), len({x[4] for x in visit} - {None})))
                visit = []
    found = visits.visits(spark.createDataFrame(clicks, "user_sk long, date_sk long, time_sk long, item_sk long, order_sk long"))
    found = [tuple(x) for x in found.collect()]
    assert sorted((u, d * 86400 + t, *rest) for u, d, t, *rest in found) == sorted(want)
    assert (21, 1, 90000, 0, 1, 0, 0) in found


def test_purchases_stay_visible_by_customer(spark, tmp_root):
    again = _store_sale("9", "5", "7", "1", "2", "10.10")
    write_line_table(spark, tmp_root, "store_sales_lines", [
        (1, 1, again), (2, 1, again), (1, 2, _store_sale("8", "5", "7", "1", "1", "0.05")), (1, 3, _store_sale("", "6", "7", "2", "", "")),
        (1, 4, _store_sale("9", "5", "8", "1", "1", "1.00")), (1, 5, _store_sale("9", "5", "", "1", "1", "1.00"))])
    write_line_table(spark, tmp_root, "web_sales_lines", [])
    back = "|".join(["9", "1", "5", "99", *["1"] * 5, "1", "3", *["0.00"] * 9])
    write_line_table(spark, tmp_root, "store_returns_lines", [(1, 1, back), (1, 2, back)])
    write_line_table(spark, tmp_root, "web_returns_lines", [])
    store = CellStore(spark, f"{tmp_root}/store")
    got = sorted(tuple(map(str, r)) for r in purchases.load_customer_purchases(spark, tmp_root, store).collect())
    assert got == [("7", "store", "1", "5", "8", "3", "10.15", "3"), ("7", "store", "2", "6", "None", "0", "0.00", "0"),
                   ("8", "store", "1", "5", "9", "1", "1.00", "3")]
    rows = store.visible("customer_purchases").groupBy("row_key").count()
    assert {r.row_key: r["count"] for r in rows.collect()} == {"0b111": 8, "0b1000": 4}


def _spread(rows):
    """Points of customers, and per segment the mean of its points."""
    raw = [[math.log1p(max(float(v), 0)) for v in (r.orders, r.store_spent, r.web_spent)] for r in rows]
    columns = []
    for values in zip(*raw, strict=True):
        mean = sum(values) / len(values)
        sd = math.sqrt(sum((v - mean) ** 2 for v in values) / len(values))
        columns.append([(v - mean) / sd if sd else 0.0 for v in values])
    points = list(zip(*columns, strict=True))
    members = {}
    for r, p in zip(rows, points, strict=True):
        members.setdefault(r.segment, []).append(p)
    return points, {s: tuple(sum(v) / len(v) for v in zip(*ps, strict=True)) for s, ps in members.items()}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_customers_are_in_their_nearest_segment(spark, data_dir, sf):
    rows = segments.customer_segments(spark, f"{data_dir}/{sf}").collect()
    points, centres = _spread(rows)
    assert set(centres) == set(range(1, 9)) and len({r.customer_sk for r in rows}) == len(rows)
    own = [math.dist(p, centres[r.segment]) for r, p in zip(rows, points, strict=True)]
    assert all(d <= min(math.dist(p, c) for c in centres.values()) + 0.01 for d, p in zip(own, points, strict=True))
    assert sum(d * d for d in own) <= 0.5 * sum(math.dist(p, (0, 0, 0)) ** 2 for p in points)


def test_few_different_points_each_get_a_centre(spark):
    # A third point far from two heaps of equal ones.
    points = spark.range(1000).select("id", *[(F.when(F.col("id") == 3, 50.0).otherwise(F.col("id") % 2)).cast("double").alias(a) for a in "xyz"])
    assert sorted(segments.cluster(points)) == [(0.0,) * 3, (1.0,) * 3, (50.0,) * 3]
    assert segments.cluster(points.limit(0)) == []
