"""Who bought what, when and in which category, over store and web.

All jobs read each sales line once, however often it was sent, and add amounts exactly.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codec import decode_long, decode_text, encode_columns
from ..functions.keys import binary_key, key_value
from ..operators.merge import collapse_last_write
from ..operators.parse import POS, file_position
from ..sinks.cell_store import CellStore
from ..spec import TableSpec
from ..tables import EXTRA_SPECS, spec
from .sales import fields_of

#: Where each channel's sales and returns hold what the jobs below read.
SALES = {
    "store": (spec("store_sales"), {"date": "ss_sold_date_sk", "item": "ss_item_sk", "customer": "ss_customer_sk",
                                    "order": "ss_ticket_number", "quantity": "ss_quantity", "paid": "ss_net_paid"}),
    "web": (spec("web_sales"), {"date": "ws_sold_date_sk", "item": "ws_item_sk", "customer": "ws_bill_customer_sk",
                                "order": "ws_order_number", "quantity": "ws_quantity", "paid": "ws_net_paid"}),
}
RETURNS = {
    "store": (spec("store_returns"), {"item": "sr_item_sk", "order": "sr_ticket_number", "quantity": "sr_return_quantity"}),
    "web": (EXTRA_SPECS["web_returns"], {"item": "wr_item_sk", "order": "wr_order_number", "quantity": "wr_return_quantity"}),
}


def feed_rows(spark: SparkSession, root: str, feeds: dict[str, tuple[TableSpec, dict[str, str]]], *names: str) -> DataFrame:
    """``channel`` and the named values of each different line.  Empty keys are null, other empty values 0."""
    kinds = {"quantity": "coalesce(CAST(nullif(quantity, '') AS BIGINT), 0L) AS quantity",
             "paid": "CAST(coalesce(nullif(paid, ''), '0') AS DECIMAL(18, 2)) AS paid"}
    frames = []
    for channel, (s, places) in feeds.items():
        # A digest stands for the line, so that whole lines needn't be shuffled to find repeats.
        digest = F.unhex(F.sha2("line", 256)).alias("digest")
        lines = fields_of(spark, root, s, {n: places[n] for n in names}, digest).distinct()
        frames.append(lines.selectExpr(f"'{channel}' AS channel", *[
            kinds.get(n, f"CAST(nullif(`{n}`, '') AS BIGINT) AS `{n}`") for n in names]))
    return reduce(DataFrame.unionByName, frames)


def last_values(spark: SparkSession, root: str, s: TableSpec, key: str, columns: dict[str, str]) -> DataFrame:
    """``key``, the first field of a stem as a number, and some text columns from the last line of each key."""
    position = file_position(F.col("shard"), F.col("line_no")).alias(POS)
    lines = fields_of(spark, root, s, {key: s.columns[0].name} | columns, position)
    lines = lines.withColumn(key, F.expr(f"CAST(nullif(`{key}`, '') AS BIGINT)")).where(F.col(key).isNotNull())
    return collapse_last_write(lines, key, POS, tuple(columns)).drop(POS)


# -- purchases of each customer ---------------------------------------------------

PURCHASES = "customer_purchases"
#: Cells of one purchase and their types; amounts are kept as text to stay exact.
PURCHASE_CELLS = {"sold_date_sk": "BIGINT", "quantity": "BIGINT", "net_paid": "STRING", "returned_quantity": "BIGINT"}
#: Cells that one task puts together to purchases again.
TASK_CELLS = 4_000_000
_FAMILIES = {"BIGINT": "long", "STRING": "str"}


def customer_purchases(spark: SparkSession, root: str) -> DataFrame:
    """What each customer bought on each order, and how much of it came back.

    Returns ``customer_sk, channel, order_number, item_sk, sold_date_sk, quantity, net_paid, returned_quantity``.
    """
    key = ["channel", "order", "item"]
    back = feed_rows(spark, root, RETURNS, "order", "item", "quantity").groupBy(*key).agg(F.sum("quantity").alias("returned"))
    bought = feed_rows(spark, root, SALES, "customer", "order", "item", "date", "quantity", "paid").dropna(subset=["customer", "order", "item"])
    bought = bought.groupBy("customer", *key).agg(
        F.min("date").alias("date"), F.sum("quantity").alias("quantity"), F.sum("paid").cast("decimal(20,2)").alias("paid"))
    return bought.join(back, key, "left").selectExpr(
        "customer AS customer_sk", "channel", "`order` AS order_number", "item AS item_sk", "`date` AS sold_date_sk",
        "quantity", "paid AS net_paid", "coalesce(returned, 0L) AS returned_quantity")


def purchase_cells(purchases: DataFrame) -> DataFrame:
    """A wide row for each customer: four cells a purchase, named ``channel/order/item/what``.

    Sorted by row key within each partition, as purchases: their cells are four times as many.
    """
    named = purchases.select(
        binary_key(F.col("customer_sk")).alias("row_key"), F.concat_ws("/", "channel", "order_number", "item_sk").alias("purchase"),
        *[F.col(c).cast("string" if t == "STRING" else "long").alias(c) for c, t in PURCHASE_CELLS.items()]).sortWithinPartitions("row_key", "purchase")
    cells = ", ".join(f"struct('{_FAMILIES[t]}' AS family, concat(purchase, '/{c}') AS qualifier, coalesce(`_v_{c}`, X'') AS value)"
                      for c, t in PURCHASE_CELLS.items())
    return encode_columns(named, list(PURCHASE_CELLS.items()), keep=["row_key", "purchase"]).selectExpr("row_key", f"inline(array({cells}))")


def purchases_of_cells(cells: DataFrame) -> DataFrame:
    """Inverse of :func:`purchase_cells`."""
    named = cells.select("row_key", "value", F.split("qualifier", "/").alias("name"))
    named = named.select("row_key", "value", *[F.get("name", F.lit(i)).alias(c) for i, c in enumerate(("channel", "order", "item", "what"))])
    # Files hold so many cells in a few MB that their size can't tell how many tasks are needed.
    key = ["row_key", "channel", "order", "item"]
    tasks = max(cells.sparkSession.sparkContext.defaultParallelism, math.ceil(cells.count() / TASK_CELLS))
    rows = named.repartition(tasks, *key).groupBy(*key).agg(
        *[F.max(F.when(F.col("what") == c, F.col("value"))).alias(c) for c in PURCHASE_CELLS])
    return rows.select(
        key_value(F.col("row_key")).alias("customer_sk"), "channel", F.col("order").cast("long").alias("order_number"),
        F.col("item").cast("long").alias("item_sk"), decode_long(F.col("sold_date_sk")).alias("sold_date_sk"),
        decode_long(F.col("quantity")).alias("quantity"), decode_text(F.col("net_paid")).cast("decimal(20,2)").alias("net_paid"),
        decode_long(F.col("returned_quantity")).alias("returned_quantity"))


def load_customer_purchases(spark: SparkSession, root: str, store: CellStore | None = None) -> DataFrame:
    """Write every customer's purchases to table ``customer_purchases``, where they are found by customer, and read them back."""
    store = store or CellStore.fresh(spark)
    store.create_table(PURCHASES, tuple(_FAMILIES.values()))
    store.write_cells(purchase_cells(customer_purchases(spark, root)), PURCHASES, in_order=True)
    return purchases_of_cells(store.visible(PURCHASES))


# -- sales by month and category ----------------------------------------------------

def monthly_category_sales(spark: SparkSession, root: str) -> DataFrame:
    """Quantity, amount and buyers by month and category, by month, by year and in all.

    Returns ``level, d_year, d_moy, i_category, quantity, net_paid, buyers``.  Sales without a known
    date or category have groups of their own, so each level adds up to the total.  No sales, no rows.
    """
    sold = feed_rows(spark, root, SALES, "date", "item", "customer", "quantity", "paid")
    add = [F.sum("quantity").alias("quantity"), F.sum("paid").cast("decimal(20,2)").alias("paid")]
    # Summed before each join, so that a hot item or day is a few rows when it is shuffled.
    sold = sold.groupBy("date", "item", "customer").agg(*add)
    dates = last_values(spark, root, spec("date_dim"), "date", {"d_year": "d_year", "d_moy": "d_moy"})
    items = last_values(spark, root, spec("item"), "item", {"i_category": "i_category"})
    group = ["d_year", "d_moy", "i_category"]
    sold = sold.join(dates, "date", "left").join(items, "item", "left").selectExpr(
        "CAST(nullif(d_year, '') AS INT) AS d_year", "CAST(nullif(d_moy, '') AS INT) AS d_moy",
        "nullif(i_category, '') AS i_category", "customer", "quantity", "paid").groupBy(*group, "customer").agg(*add)
    levels = {0: "category", 1: "month", 3: "year", 7: "total"}  # a bit for each column that is summed over
    return sold.groupingSets([group, group[:2], group[:1], []], *group).agg(
        F.grouping_id().alias("level"), *add, F.countDistinct("customer").alias("buyers"),
    ).select(F.create_map(*[F.lit(x) for pair in levels.items() for x in pair])[F.col("level").cast("int")].alias("level"),
             *group, "quantity", F.col("paid").alias("net_paid"), "buyers")


# -- competitors' offers --------------------------------------------------------------

def _sold_between(first: Column, last: Column) -> Column:
    days = F.filter("days", lambda d: d["date"].between(first, last))
    return F.coalesce(F.aggregate(days, F.lit(0).cast("long"), lambda total, d: total + d["quantity"]), F.lit(0))


def competitor_price_effect(spark: SparkSession, root: str) -> DataFrame:
    """What was sold of an item during a competitor's offer, and in as many days before it.

    Returns ``imp_sk, item_sk, offer_days, sold_before, sold_during``.  An offer without
    an end runs to the latest day with sales.
    """
    daily = feed_rows(spark, root, SALES, "item", "date", "quantity").where("`date` IS NOT NULL").groupBy("item", "date").agg(
        F.sum("quantity").alias("quantity"))
    # An item's history has at most one entry for each day of the calendar, however much was sold.
    history = daily.where("item IS NOT NULL").groupBy("item").agg(F.collect_list(F.struct("date", "quantity")).alias("days"))
    offers = last_values(spark, root, spec("item_marketprices"), "imp_sk", {
        "item": "imp_item_sk", "first": "imp_start_date", "last": "imp_end_date"})
    offers = offers.where("`first` <> ''").select(
        "imp_sk", F.expr("CAST(nullif(item, '') AS BIGINT)").alias("item"), F.col("first").cast("long").alias("first"),
        F.coalesce(F.expr("CAST(nullif(`last`, '') AS BIGINT)"), daily.agg(F.max("date")).scalar()).alias("last"))
    length = F.greatest(F.col("last") - F.col("first") + 1, F.lit(0)).cast("long")
    first = F.col("first")
    return offers.withColumn("offer_days", length).join(history, "item", "left").select(
        "imp_sk", F.col("item").alias("item_sk"), "offer_days",
        _sold_between(first - F.col("offer_days"), first - 1).alias("sold_before"),
        _sold_between(first, F.col("last")).alias("sold_during"))


# Reference SQL (DuckDB dialect, one view per input table) stating what the jobs above return.
_SOLD = """sold AS (
  SELECT 'store' AS channel, f[1] AS day, f[3] AS item, f[4] AS customer, f[10] AS ticket, f[11] AS quantity, f[21] AS paid
  FROM (SELECT string_split(line, '|') AS f FROM (SELECT DISTINCT line FROM store_sales_lines))
  UNION ALL SELECT 'web', f[1], f[4], f[5], f[18], f[19], f[30]
  FROM (SELECT string_split(line, '|') AS f FROM (SELECT DISTINCT line FROM web_sales_lines)))"""
_NUMBER = "CAST(coalesce(nullif({0}, ''), '0') AS {1})".format
_LAST = """SELECT arg_max(string_split(line, '|'), shard * 4294967296 + line_no) AS f
  FROM {0} WHERE stem = '{1}' GROUP BY split_part(line, '|', 1)""".format

CUSTOMER_PURCHASES_SQL = f"""
WITH {_SOLD}, back AS (
  SELECT channel, ticket, item, sum({_NUMBER("quantity", "BIGINT")}) AS quantity FROM (
    SELECT 'store' AS channel, f[10] AS ticket, f[3] AS item, f[11] AS quantity
    FROM (SELECT string_split(line, '|') AS f FROM (SELECT DISTINCT line FROM store_returns_lines))
    UNION ALL SELECT 'web', f[14], f[3], f[15] FROM (SELECT string_split(line, '|') AS f FROM (SELECT DISTINCT line FROM web_returns_lines)))
  GROUP BY ALL)
SELECT CAST(customer AS BIGINT) AS customer_sk, channel, CAST(ticket AS BIGINT) AS order_number, CAST(item AS BIGINT) AS item_sk,
  min(CAST(nullif(day, '') AS BIGINT)) AS sold_date_sk, CAST(sum({_NUMBER("s.quantity", "BIGINT")}) AS BIGINT) AS quantity,
  CAST(sum({_NUMBER("paid", "DECIMAL(18, 2)")}) AS DECIMAL(20, 2)) AS net_paid, CAST(coalesce(any_value(b.quantity), 0) AS BIGINT) AS returned_quantity
FROM sold s LEFT JOIN back b USING (channel, ticket, item) WHERE customer <> '' AND ticket <> '' AND item <> ''
GROUP BY customer, channel, ticket, item
"""

MONTHLY_CATEGORY_SALES_SQL = f"""
WITH {_SOLD}, dates AS ({_LAST("calendar_lines", "date_dim")}), items AS ({_LAST("dim_lines", "item")}), known AS (
  SELECT CAST(nullif(d.f[7], '') AS INT) AS d_year, CAST(nullif(d.f[9], '') AS INT) AS d_moy, nullif(i.f[13], '') AS i_category,
    nullif(customer, '') AS customer, {_NUMBER("quantity", "BIGINT")} AS quantity, {_NUMBER("paid", "DECIMAL(18, 2)")} AS paid
  FROM sold LEFT JOIN dates d ON nullif(day, '') = d.f[1] LEFT JOIN items i ON nullif(item, '') = i.f[1])
SELECT ['category', 'month', '', 'year', '', '', '', 'total'][1 + GROUPING(d_year, d_moy, i_category)] AS level, d_year, d_moy, i_category,
  CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(paid) AS DECIMAL(20, 2)) AS net_paid, count(DISTINCT customer) AS buyers
FROM known GROUP BY GROUPING SETS ((d_year, d_moy, i_category), (d_year, d_moy), (d_year), ())
"""

COMPETITOR_PRICE_EFFECT_SQL = f"""
WITH {_SOLD}, offers AS (
  SELECT CAST(f[1] AS BIGINT) AS imp_sk, CAST(f[2] AS BIGINT) AS item_sk, CAST(f[5] AS BIGINT) AS a,
    coalesce(CAST(nullif(f[6], '') AS BIGINT), (SELECT max(CAST(nullif(day, '') AS BIGINT)) FROM sold)) AS b
  FROM ({_LAST("dim_lines", "imp")}) WHERE f[5] <> ''),
sales AS (SELECT CAST(item AS BIGINT) AS item_sk, CAST(day AS BIGINT) AS day, {_NUMBER("quantity", "BIGINT")} AS n FROM sold WHERE item <> '' AND day <> '')
SELECT imp_sk, any_value(o.item_sk) AS item_sk, any_value(greatest(b - a + 1, 0)) AS offer_days,
  CAST(coalesce(sum(n) FILTER (day < a AND day >= a - greatest(b - a + 1, 0)), 0) AS BIGINT) AS sold_before,
  CAST(coalesce(sum(n) FILTER (day BETWEEN a AND b), 0) AS BIGINT) AS sold_during
FROM offers o LEFT JOIN sales s ON o.item_sk = s.item_sk GROUP BY imp_sk
"""
