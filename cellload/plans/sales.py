"""Jobs that combine the fact feeds: what sells together, and what each item earned."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.parse import FIELDS, raw_field, split_fields
from ..sources.line_tables import read_stem_lines
from ..spec import TableSpec
from ..tables import EXTRA_SPECS, spec

#: Items of a ticket that are paired at once; a longer ticket is dealt into blocks of about so many.
BLOCK_ITEMS = 200
#: Pairs that one task makes.
TASK_PAIRS = 5_000_000
#: Lines sent again make tickets look longer than they are, so the number of tasks has a limit.
MOST_TASKS = 20_000


def fields_of(spark: SparkSession, root: str, s: TableSpec, columns: dict[str, str], *more: F.Column) -> DataFrame:
    """Text of some input columns, renamed as ``columns`` says, for every line of a stem."""
    places = {new: s.columns.index(s.column(name)) for new, name in columns.items()}
    split = read_stem_lines(spark, root, s.stem).select(split_fields(F.col("line")).alias(FIELDS), *more)
    kept = split.columns[1:]
    return split.select(*[raw_field(F.col(FIELDS), i).alias(new) for new, i in places.items()], *kept)


def pair_counts(baskets: DataFrame) -> DataFrame:
    """On how many tickets each pair of items stands together: ``a < b, tickets``.

    ``baskets``: ``ticket, item``, in any order and with repeats.  A ticket's
    items are dealt into blocks and every two blocks are paired on their own, so the pairs of a very long
    ticket are made by many tasks, a bounded number at a time.  There are as many tasks as the pairs need: the
    tickets, which are far smaller, don't tell.
    """
    sizes = baskets.groupBy("ticket").agg(F.count(F.lit(1)).alias("lines"))
    pairs = sizes.agg(F.sum(F.col("lines").cast("double") * (F.col("lines") - 1) / 2)).first()[0] or 0
    tasks = min(max(baskets.sparkSession.sparkContext.defaultParallelism, math.ceil(pairs / TASK_PAIRS)), MOST_TASKS)
    sizes = sizes.select("ticket", F.ceil(F.col("lines") / BLOCK_ITEMS).cast("int").alias("blocks"))
    long = sizes.where("blocks > 1")
    dealt = baskets.join(long, "ticket", "left").select(
        "ticket", "item", F.coalesce("blocks", F.lit(1)).alias("blocks"),
        F.coalesce(F.expr("pmod(hash(item), blocks)"), F.lit(0)).alias("block"))
    blocks = dealt.groupBy("ticket", "blocks", "block").agg(F.sort_array(F.collect_set("item")).alias("items"))
    blocks = blocks.repartition(tasks, "ticket", "block")
    inside = blocks.selectExpr("""explode(flatten(transform(items, (x, i) ->
        transform(slice(items, i + 2, size(items)), y -> struct(x AS a, y AS b))))) AS pair""")
    # Each block goes to its meeting with every other one; a meeting has exactly two.
    meetings = blocks.where("blocks > 1").selectExpr(
        "ticket", "block", "items", "explode(filter(sequence(0, blocks - 1), other -> other <> block)) AS other")
    meetings = meetings.groupBy("ticket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).agg(
        F.first(F.expr("CASE WHEN block < other THEN items END"), True).alias("x_items"),
        F.first(F.expr("CASE WHEN block > other THEN items END"), True).alias("y_items"))
    across = meetings.repartition(tasks, "ticket", "low", "high").where("x_items IS NOT NULL AND y_items IS NOT NULL").selectExpr("""explode(flatten(transform(x_items, x ->
        transform(y_items, y -> struct(least(x, y) AS a, greatest(x, y) AS b))))) AS pair""")
    return inside.unionByName(across).groupBy("pair.a", "pair.b").agg(F.count(F.lit(1)).alias("tickets"))


def _baskets(spark: SparkSession, root: str, table: str, ticket: str, item: str) -> DataFrame:
    fields = fields_of(spark, root, spec(table), {"ticket": ticket, "item": item}).where("ticket <> '' AND item <> ''")
    return fields.select(F.col("ticket").cast("long"), F.col("item").cast("long"))


def items_bought_together(spark: SparkSession, root: str, best: int = 10) -> DataFrame:
    """For each item the ``best`` others most often on the same store ticket.

    Returns ``item_sk, rank, other_item_sk, tickets``; ties go to the smaller other item.
    """
    pairs = pair_counts(_baskets(spark, root, "store_sales", "ss_ticket_number", "ss_item_sk"))
    both = pairs.selectExpr("tickets", "inline(array(struct(a AS item_sk, b AS other_item_sk), struct(b AS item_sk, a AS other_item_sk)))")
    # Spark keeps only each task's best rows of an item before it brings them together.
    order = Window.partitionBy("item_sk").orderBy(F.desc("tickets"), "other_item_sk")
    return both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select(
        "item_sk", "rank", "other_item_sk", "tickets")


def item_pair_returns(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of items returned from the same ticket, and how often both were bought together.

    Returns ``item_sk, other_item_sk, returned_tickets, bought_tickets``.
    """
    returned = pair_counts(_baskets(spark, root, "store_returns", "sr_ticket_number", "sr_item_sk"))
    bought = pair_counts(_baskets(spark, root, "store_sales", "ss_ticket_number", "ss_item_sk"))
    return returned.withColumnRenamed("tickets", "returned_tickets").join(bought, ["a", "b"], "left").select(
        F.col("a").alias("item_sk"), F.col("b").alias("other_item_sk"), "returned_tickets",
        F.coalesce("tickets", F.lit(0)).alias("bought_tickets"))


#: Item, quantity and amount of each feed, and whether it adds to sales or returns.
FEEDS = (
    (spec("store_sales"), "ss_item_sk", "ss_quantity", "ss_net_paid", "sold"),
    (spec("web_sales"), "ws_item_sk", "ws_quantity", "ws_net_paid", "sold"),
    (spec("store_returns"), "sr_item_sk", "sr_return_quantity", "sr_return_amt", "returned"),
    (EXTRA_SPECS["web_returns"], "wr_item_sk", "wr_return_quantity", "wr_return_amt", "returned"),
)


def item_net_sales(spark: SparkSession, root: str) -> DataFrame:
    """What each item sold and what came back, over store and web.

    Lines sent again count once.  Returns ``item_sk, sold_quantity,
    returned_quantity, sold_amount, returned_amount, net_amount``; amounts are exact.
    """
    feeds = []
    for s, item, quantity, amount, side in FEEDS:
        # A digest stands for the line, so that whole lines needn't be shuffled to find repeats.
        digest = F.unhex(F.sha2("line", 256)).alias("digest")
        lines = fields_of(spark, root, s, {"item": item, "quantity": quantity, "amount": amount}, digest)
        feeds.append(lines.where("item <> ''").distinct().selectExpr(
            "CAST(item AS BIGINT) AS item_sk", f"'{side}' AS side",
            "CAST(coalesce(nullif(quantity, ''), '0') AS BIGINT) AS quantity",
            "CAST(coalesce(nullif(amount, ''), '0') AS DECIMAL(18, 2)) AS amount"))
    total = lambda side, value, kind: F.coalesce(F.sum(F.when(F.col("side") == side, F.col(value))), F.lit(0)).cast(kind)
    totals = reduce(DataFrame.unionByName, feeds).groupBy("item_sk").agg(*[
        total(side, value, kind).alias(f"{side}_{value}")
        for value, kind in (("quantity", "long"), ("amount", "decimal(20,2)")) for side in ("sold", "returned")])
    return totals.withColumn("net_amount", (F.col("sold_amount") - F.col("returned_amount")).cast("decimal(20,2)"))


# Reference SQL (DuckDB dialect, one view per input table) stating what the jobs above return.
_PAIRS = """
  SELECT x.item AS a, y.item AS b, count(*) AS tickets FROM {0} x JOIN {0} y ON x.ticket = y.ticket AND x.item <> y.item
  GROUP BY ALL"""
_BASKETS = """
  SELECT DISTINCT CAST(f[10] AS BIGINT) AS ticket, CAST(f[3] AS BIGINT) AS item
  FROM (SELECT string_split(line, '|') AS f FROM {0}_lines) WHERE f[10] <> '' AND f[3] <> ''"""

ITEMS_BOUGHT_TOGETHER_SQL = f"""
WITH sold AS ({_BASKETS.format("store_sales")}), pairs AS ({_PAIRS.format("sold")})
SELECT a AS item_sk, CAST(row_number() OVER (PARTITION BY a ORDER BY tickets DESC, b) AS INT) AS rank, b AS other_item_sk, tickets
FROM pairs QUALIFY rank <= 10
"""

ITEM_PAIR_RETURNS_SQL = f"""
WITH sold AS ({_BASKETS.format("store_sales")}), bought AS ({_PAIRS.format("sold")}),
back AS ({_BASKETS.format("store_returns")}), returned AS ({_PAIRS.format("back")})
SELECT r.a AS item_sk, r.b AS other_item_sk, r.tickets AS returned_tickets, coalesce(s.tickets, 0) AS bought_tickets
FROM returned r LEFT JOIN bought s USING (a, b) WHERE r.a < r.b
"""

ITEM_NET_SALES_SQL = """
WITH feeds AS (
  SELECT f[3] AS item, f[11] AS sq, '' AS rq, f[21] AS sa, '' AS ra
  FROM (SELECT string_split(line, '|') AS f FROM (SELECT DISTINCT line FROM store_sales_lines))
  UNION ALL SELECT f[4], f[19], '', f[30], '' FROM (SELECT string_split(line, '|') AS f FROM (SELECT DISTINCT line FROM web_sales_lines))
  UNION ALL SELECT f[3], '', f[11], '', f[12] FROM (SELECT string_split(line, '|') AS f FROM (SELECT DISTINCT line FROM store_returns_lines))
  UNION ALL SELECT f[3], '', f[15], '', f[16] FROM (SELECT string_split(line, '|') AS f FROM (SELECT DISTINCT line FROM web_returns_lines)))
SELECT CAST(item AS BIGINT) AS item_sk,
  CAST(sum(CAST(coalesce(nullif(sq, ''), '0') AS BIGINT)) AS BIGINT) AS sold_quantity,
  CAST(sum(CAST(coalesce(nullif(rq, ''), '0') AS BIGINT)) AS BIGINT) AS returned_quantity,
  CAST(sum(CAST(coalesce(nullif(sa, ''), '0') AS DECIMAL(18, 2))) AS DECIMAL(20, 2)) AS sold_amount,
  CAST(sum(CAST(coalesce(nullif(ra, ''), '0') AS DECIMAL(18, 2))) AS DECIMAL(20, 2)) AS returned_amount,
  CAST(sold_amount - returned_amount AS DECIMAL(20, 2)) AS net_amount
FROM feeds WHERE item <> '' GROUP BY item_sk
"""
