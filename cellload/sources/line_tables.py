"""Line tables: shard sets already landed as Parquet.

Each table holds ``shard int, line_no int, line string`` (plus ``stem`` when
it mixes several stems).  File order is shard, then line_no.  Filters on
``stem`` and ``shard`` are pushed down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Line table of each stem, and whether it mixes stems (then it has a column
# ``stem`` to filter on).
STEM_TABLES = {
    "store_sales": ("store_sales_lines", False),
    "store_returns": ("store_returns_lines", False),
    "web_sales": ("web_sales_lines", False),
    "inventory": ("inventory_lines", False),
    "web_clickstreams": ("clickstream_lines", False),
    "product_reviews": ("review_lines", False),
    "customer": ("dim_lines", True),
    "customer_address": ("dim_lines", True),
    "item": ("dim_lines", True),
    "imp": ("dim_lines", True),
    "promotion": ("dim_lines", True),
    "store": ("dim_lines", True),
    "warehouse": ("dim_lines", True),
    "web_page": ("dim_lines", True),
    "web_site": ("dim_lines", True),
    "date_dim": ("calendar_lines", True),
    "time_dim": ("calendar_lines", True),
    "income_band": ("calendar_lines", True),
    "reason": ("calendar_lines", True),
    "ship_mode": ("calendar_lines", True),
    "customer_demographics": ("calendar_lines", True),
}

# Line tables outside the run over all tables.
EXTRA_TABLES = {
    "household_demographics": "household_demographics_lines",
    "web_returns": "web_returns_lines",
}

SINGLE_STEM_TABLES = {t: s for s, (t, multi) in STEM_TABLES.items() if not multi}
MULTI_STEM_TABLES = sorted({t for t, multi in STEM_TABLES.values() if multi})


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(root, table))


def read_stem_lines(
    spark: SparkSession, root: str, stem: str, shards: tuple[int, ...] | None = None
) -> DataFrame:
    """Lines of one stem: ``shard, line_no, line``, in no particular order."""
    table, multi = STEM_TABLES.get(stem) or (EXTRA_TABLES[stem], False)
    df = read_table(spark, root, table)
    if multi:
        df = df.where(F.col("stem") == stem)
    if shards is not None:
        df = df.where(F.col("shard").isin(list(shards)))
    return df.select("shard", "line_no", "line")


def read_all_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every stem: ``stem, shard, line_no, line``.

    One scan per line table, combined with UNION ALL; nothing is shuffled.
    """
    frames = []
    for table, stem in sorted(SINGLE_STEM_TABLES.items()):
        frames.append(
            read_table(spark, root, table).select(
                F.lit(stem).alias("stem"), "shard", "line_no", "line"
            )
        )
    for table in MULTI_STEM_TABLES:
        frames.append(read_table(spark, root, table).select("stem", "shard", "line_no", "line"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
