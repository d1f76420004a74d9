import collections
import itertools
import random

from cellload.plans import profiles, sales
from cellload.sinks import CellStore

from tests.helpers import write_line_table


def test_long_tickets_lose_no_pair(spark, monkeypatch):
    monkeypatch.setattr(sales, "BLOCK_ITEMS", 8)
    r = random.Random(4)
    # One ticket with most items, a hot item on nearly every ticket, single items and repeats.
    rows = [(1, i) for i in range(120)] * 2 + [(t, 7) for t in range(2, 60)] + [(r.randrange(2, 60), r.randrange(120)) for _ in range(900)]
    found = sales.pair_counts(spark.createDataFrame(rows, "ticket long, item long")).collect()
    tickets = collections.defaultdict(set)
    for ticket, item in rows:
        tickets[ticket].add(item)
    want = collections.Counter(p for items in tickets.values() for p in itertools.combinations(sorted(items), 2))
    assert {(x.a, x.b): x.tickets for x in found} == want and len(found) == len(want)


def _sale(item, quantity, paid):
    return "|".join(["1", "1", item, "1", *["1"] * 5, "1", quantity, *["0.00"] * 9, paid, "0.00", "0.00"])


def test_lines_sent_again_count_once(spark, tmp_root):
    again, other = _sale("5", "2", "10.10"), _sale("5", "2", "10.10").replace("|0.00|0.00", "|0.00|0.01")
    write_line_table(spark, tmp_root, "store_sales_lines", [
        (1, 1, again), (1, 2, again), (9, 1, again), (1, 3, other), (1, 4, _sale("5", "", "")), (1, 5, _sale("", "1", "1.00")),
        (2, 1, _sale("6", "1", "-0.05"))])
    write_line_table(spark, tmp_root, "web_sales_lines", [])
    back = "|".join(["1", "1", "7", *["1"] * 7, "3", "0.30", *["0.00"] * 8])
    write_line_table(spark, tmp_root, "store_returns_lines", [(1, 1, back), (1, 2, back)])
    write_line_table(spark, tmp_root, "web_returns_lines", [])
    got = {r.item_sk: [str(x) for x in r[1:]] for r in sales.item_net_sales(spark, tmp_root).collect()}
    assert got == {5: ["4", "0", "20.20", "0.00", "20.20"], 6: ["1", "0", "-0.05", "0.00", "-0.05"], 7: ["0", "3", "0.00", "0.30", "-0.30"]}


def test_profiles_keep_every_customer_once(spark, tmp_root):
    def customer(key, demo, household, address, name):
        return "|".join([key, f"C{key}", demo, household, address, "1", "1", "", name, "", "N", "1", "1", "1", "", "", "", ""])

    address = "|".join(["0", "A0", "", "", "", "", "Üb", "", "CA", "00123", "", "0", ""])
    write_line_table(spark, tmp_root, "dim_lines", [
        ("customer", 1, 1, customer("1", "4", "9", "0", "old")), ("customer", 1, 2, customer("2", "", "", "", " Ann ")),
        ("customer", 2, 1, customer("1", "4", "9", "0", "new")), ("customer_address", 1, 1, address)], with_stem=True)
    write_line_table(spark, tmp_root, "calendar_lines", [
        ("customer_demographics", 1, 1, "4|F|S|Primary|1|Good|0|0|0"), ("income_band", 1, 1, "3||20000")], with_stem=True)
    write_line_table(spark, tmp_root, "household_demographics_lines", [(1, 1, "9|3|>10000||1")])
    store = CellStore(spark, f"{tmp_root}/store")
    got = sorted(tuple(r) for r in profiles.load_customer_profiles(spark, tmp_root, store).collect())
    assert got == [(1, "C1", "new", None, None, "Üb", "CA", "00123", "F", "S", "Primary", ">10000", 0, 0, 20000),
                   (2, "C2", " Ann ", *[None] * 12)]
    assert store.visible("customer_profiles").count() == 2 * 14
