"""Visits to the web shop, from single clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..tables import spec
from .profiles import current_rows

#: A visit ends when the next click comes more than so many seconds later.
PAUSE = 3600
DAY = 86400


def visits(clicks: DataFrame, pause: int = PAUSE) -> DataFrame:
    """Groups clicks (``user_sk, date_sk, time_sk, item_sk, order_sk``) into visits.

    Clicks of a user within one stretch of ``pause`` seconds always share a visit.  So clicks are first added up
    by stretch, and only a user's stretches, as many as the calendar has at most, are put in order.
    """
    moment = F.col("date_sk") * DAY + F.col("time_sk")
    clicks = clicks.select("*", moment.alias("moment"), (moment - F.pmod(moment, F.lit(pause))).alias("stretch"))
    parts = clicks.groupBy("user_sk", "stretch", "item_sk", "order_sk").agg(
        F.min("moment").alias("first"), F.max("moment").alias("last"), F.min_by("date_sk", "moment").alias("date_sk"),
        F.count(F.lit(1)).alias("clicks"))
    stretches = parts.groupBy("user_sk", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    order = Window.partitionBy("user_sk").orderBy("stretch")
    goes_on = F.col("first") - F.lag("last").over(order) <= pause
    stretches = stretches.withColumn("start", F.when(goes_on, None).otherwise(F.col("first")))
    stretches = stretches.select("user_sk", "stretch", F.last("start", ignorenulls=True).over(order).alias("start"))
    found = parts.join(stretches, ["user_sk", "stretch"]).groupBy("user_sk", "start").agg(
        F.min_by("date_sk", "first").alias("start_date_sk"), F.max("last").alias("end"), F.sum("clicks").alias("clicks"),
        F.countDistinct("item_sk").alias("items"), F.countDistinct("order_sk").alias("orders"))
    return found.select("user_sk", "start_date_sk", (F.col("start") - F.col("start_date_sk") * DAY).alias("start_time_sk"),
                        (F.col("end") - F.col("start")).alias("duration_seconds"), "clicks", "items", "orders")


def click_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Visits of all known users: ``user_sk, start_date_sk, start_time_sk, duration_seconds, clicks, items, orders``."""
    rows = current_rows(spark, root, spec("web_clickstreams"), "wcs_click_sk").where("wcs_user_sk IS NOT NULL")
    return visits(rows.selectExpr("wcs_user_sk AS user_sk", "wcs_click_date_sk AS date_sk", "wcs_click_time_sk AS time_sk",
                                  "wcs_item_sk AS item_sk", "wcs_sales_sk AS order_sk"))


# Reference SQL (DuckDB dialect, one view per input table) stating what the job above returns.
CLICK_SESSIONS_SQL = """
WITH clicks AS (
  SELECT CAST(f[7] AS BIGINT) AS user_sk, CAST(coalesce(nullif(f[2], ''), '0') AS BIGINT) AS day, nullif(f[5], '') AS item, nullif(f[4], '') AS sale,
    day * 86400 + CAST(coalesce(nullif(f[3], ''), '0') AS BIGINT) AS moment
  FROM (SELECT arg_max(string_split(line, '|'), shard * 4294967296 + line_no) AS f FROM clickstream_lines GROUP BY split_part(line, '|', 1))
  WHERE f[7] <> ''),
marked AS (SELECT *, coalesce(moment - lag(moment) OVER (PARTITION BY user_sk ORDER BY moment) > 3600, true) AS new FROM clicks),
numbered AS (SELECT *, count(*) FILTER (new) OVER (PARTITION BY user_sk ORDER BY moment) AS visit FROM marked)
SELECT user_sk, arg_min(day, moment) AS start_date_sk, min(moment) - start_date_sk * 86400 AS start_time_sk, max(moment) - min(moment) AS duration_seconds,
  count(*) AS clicks, count(DISTINCT item) AS items, count(DISTINCT sale) AS orders
FROM numbered GROUP BY user_sk, visit
"""
