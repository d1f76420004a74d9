"""Reports over the raw line tables, run before (or instead of) a load.

All of them are aggregations with map-side partial aggregation or joins the
optimiser plans; none collects lines to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.keys import binary_key
from ..operators.keys import block_of
from ..operators.parse import (
    FIELDS,
    POS,
    REASON,
    file_position,
    parse_lines,
    raw_field,
    split_fields,
    strict_problem,
)
from ..sources.line_tables import read_all_lines, read_stem_lines
from ..tables import LOAD_ORDER, spec

# Tables whose row key is a non-unique column, with their key column.
COLLIDING_KEYS = {
    "store_sales": "ss_sold_date_sk",
    "store_returns": "sr_returned_date_sk",
    "web_sales": "ws_order_number",
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _all_stem_lines(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Every line of a table's stem, all shards (reports ignore shard limits)."""
    s = spec(name)
    return read_stem_lines(spark, root, s.stem)


def validate_all_stems(spark: SparkSession, root: str) -> DataFrame:
    """Dry run: lines and bad lines per stem, under the load rules.  Loads nothing."""
    frames = []
    for name in LOAD_ORDER:
        s = spec(name)
        parsed = parse_lines(_all_stem_lines(spark, root, name), s)
        frames.append(
            parsed.agg(
                F.count(F.lit(1)).alias("lines"),
                F.count(F.col(REASON)).alias("bad_lines"),
            ).select(F.lit(s.stem).alias("stem"), "lines", "bad_lines")
        )
    return _union(frames).where(F.col("lines") > 0)


def _column_catalog(spark: SparkSession) -> DataFrame:
    """``stem, pos, column_name, stored_as`` for every input column (316 rows)."""
    rows = []
    for name in LOAD_ORDER:
        s = spec(name)
        for i, c in enumerate(s.columns):
            kept_null = not c.numeric or c.name in s.keep_null
            rows.append((s.stem, i, c.name, "null" if kept_null else "zero"))
    return spark.createDataFrame(rows, "stem string, pos int, column_name string, stored_as string")


def zero_fill_report(spark: SparkSession, root: str) -> DataFrame:
    """Per stem and column: empty fields in valid lines, and how the load stores them."""
    frames = []
    for name in LOAD_ORDER:
        s = spec(name)
        valid = parse_lines(_all_stem_lines(spark, root, name), s).where(F.col(REASON).isNull())
        empties = valid.select(F.posexplode(split_fields(F.col("line"))).alias("pos", "field")).where(
            F.col("field") == ""
        )
        frames.append(empties.groupBy("pos").agg(F.count(F.lit(1)).alias("empty_fields"))
                      .select(F.lit(s.stem).alias("stem"), "pos", "empty_fields"))
    counts = _union(frames)
    return counts.join(F.broadcast(_column_catalog(spark)), ["stem", "pos"]).select(
        "stem", "column_name", "empty_fields", "stored_as"
    )


def dedupe_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Groups of byte-identical lines within a stem: first position and copies."""
    # The tables are read once, and lines are grouped by their SHA-256 digest: no two texts with the
    # same digest are known, and whole lines needn't be shuffled or sorted.
    lines = read_all_lines(spark, root).where(F.col("stem").isNotNull()).withColumn("_digest", F.unhex(F.sha2("line", 256)))
    groups = lines.groupBy("stem", "_digest").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(file_position(F.col("shard"), F.col("line_no"))).alias("_first"),
    )
    return groups.where(F.col("copies") >= 2).select(
        "stem", *_unpack_position("_first", "first_shard", "first_line_no"), "copies"
    )


def _unpack_position(col: str, shard: str, line_no: str):
    pos = F.col(col)
    return (
        F.floor(pos / F.lit(1 << 32)).cast("int").alias(shard),
        (F.pmod(pos, F.lit(1 << 32)) - F.lit(1 << 31)).cast("int").alias(line_no),
    )


def shard_size_report(spark: SparkSession, root: str) -> DataFrame:
    """Lines, file bytes (with newlines) and longest line per stem and shard."""
    lines = read_all_lines(spark, root)
    size = F.octet_length("line")
    return lines.groupBy("stem", "shard").agg(
        F.count(F.lit(1)).alias("lines"),
        (F.sum(size) + F.count(F.lit(1))).cast("long").alias("file_bytes"),
        F.max(size).cast("long").alias("max_line_bytes"),
    )


def _key_field(name: str, column: str):
    s = spec(name)
    return raw_field(split_fields(F.col("line")), s.columns.index(s.column(column)))


def _int_or_zero(raw) -> F.Column:
    return F.when(raw == "", F.lit(0).cast("long")).otherwise(raw.try_cast("long"))


def key_collision_report(spark: SparkSession, root: str) -> DataFrame:
    """Row keys held by several lines in the non-unique-key fact loads, and the winner."""
    frames = []
    for name, column in COLLIDING_KEYS.items():
        lines = _all_stem_lines(spark, root, name)
        keyed = lines.select(
            _int_or_zero(_key_field(name, column)).alias("_k"),
            file_position(F.col("shard"), F.col("line_no")).alias(POS),
        ).where(F.col("_k").isNotNull())
        grouped = keyed.groupBy("_k").agg(F.count(F.lit(1)).alias("lines"), F.max(POS).alias("_win"))
        frames.append(
            grouped.where(F.col("lines") >= 2).select(
                F.lit(name).alias("tbl"),
                binary_key(F.col("_k")).alias("row_key"),
                "lines",
                *_unpack_position("_win", "win_shard", "win_line_no"),
            )
        )
    return _union(frames)


TOP_KEYS = {
    "store_sales": "ss_sold_date_sk",
    "store_returns": "sr_returned_date_sk",
    "web_sales": "ws_order_number",
    "web_clickstreams": "wcs_click_sk",
}


def top_keys_by_lines(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` keys with the most lines per big table (ties: smaller key first)."""
    frames = []
    for name, column in TOP_KEYS.items():
        counts = (
            _all_stem_lines(spark, root, name)
            .select(_int_or_zero(_key_field(name, column)).alias("_k"))
            .where(F.col("_k").isNotNull())
            .groupBy("_k")
            .agg(F.count(F.lit(1)).alias("lines"))
        )
        # A per-partition top-k merged on the driver side of the plan: never a
        # sort of all keys in one task.
        top = counts.orderBy(F.desc("lines"), F.asc("_k")).limit(k)
        frames.append(top.select(F.lit(name).alias("tbl"), "_k", "lines"))
    ranked = Window.partitionBy("tbl").orderBy(F.desc("lines"), F.asc("_k"))
    return _union(frames).select(
        "tbl",
        F.row_number().over(ranked).cast("int").alias("rank"),
        binary_key(F.col("_k")).alias("row_key"),
        "lines",
    )


def late_sales_lines(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Sales lines whose date lies more than ``days`` before the latest date seen earlier.

    The running maximum over file order is computed in three exact layers:
    within a block of 65,536 line numbers (a bounded window), over earlier
    blocks of the same shard, and over earlier shards (small frames).
    """
    lines = _all_stem_lines(spark, root, "store_sales")
    raw = _key_field("store_sales", "ss_sold_date_sk")
    dated = lines.select(
        "shard", "line_no", block_of(F.col("line_no")).alias("_block"),
        F.when(raw != "", raw.try_cast("long")).alias("_d"),
    )
    blocks = dated.groupBy("shard", "_block").agg(F.max("_d").alias("_bmax"))
    in_shard = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("shard", "_block", "_bmax", F.max("_bmax").over(in_shard).alias("_before_block"))
    shards = blocks.groupBy("shard").agg(F.max("_bmax").alias("_smax"))
    shard_before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.max("_smax").over(shard_before).alias("_before_shard"))
    prior = blocks.join(shards, "shard").select(
        "shard", "_block", F.greatest("_before_block", "_before_shard").alias("_prior")
    )
    in_block = Window.partitionBy("shard", "_block").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    with_max = dated.withColumn("_in_block", F.max("_d").over(in_block)).join(prior, ["shard", "_block"])
    m = F.greatest("_in_block", "_prior")
    return with_max.where(F.col("_d").isNotNull() & m.isNotNull() & (F.col("_d") < m - days)).select(
        "shard", "line_no", F.col("_d").alias("sold_date_sk"), (m - days).alias("watermark")
    )


def dangling_references(spark: SparkSession, root: str) -> DataFrame:
    """Sales and return lines whose keys match no dimension line or no sale."""
    sales = _all_stem_lines(spark, root, "store_sales")
    returns = _all_stem_lines(spark, root, "store_returns")

    def ints(lines, name, cols):
        return lines.select(*[_key_field(name, c).try_cast("long").alias(c) for c in cols])

    def targets(name, column):
        return ints(_all_stem_lines(spark, root, name), name, [column]).where(
            F.col(column).isNotNull()).distinct()

    checks = []
    for ref, tname, tcol in (
        ("ss_item_sk", "item", "i_item_sk"),
        ("ss_customer_sk", "customer", "c_customer_sk"),
        ("ss_sold_date_sk", "date_dim", "d_date_sk"),
    ):
        # Counted by key first: a hot item or day is one row when it is joined.
        refs = ints(sales, "store_sales", [ref]).where(F.col(ref).isNotNull()).groupBy(ref).count()
        missing = refs.join(targets(tname, tcol), refs[ref] == F.col(tcol), "left_anti")
        checks.append(
            missing.agg(
                F.coalesce(F.sum("count"), F.lit(0)).alias("dangling_lines"),
                F.count(F.lit(1)).alias("dangling_keys"),
            ).select(F.lit(ref).alias("ref_column"), "dangling_lines", "dangling_keys")
        )
    ret = ints(returns, "store_returns", ["sr_ticket_number", "sr_item_sk"]).where(
        F.col("sr_ticket_number").isNotNull() & F.col("sr_item_sk").isNotNull()
    )
    sold = ints(sales, "store_sales", ["ss_ticket_number", "ss_item_sk"]).where(
        F.col("ss_ticket_number").isNotNull() & F.col("ss_item_sk").isNotNull()
    ).distinct()
    missing = ret.join(
        sold,
        (ret.sr_ticket_number == sold.ss_ticket_number) & (ret.sr_item_sk == sold.ss_item_sk),
        "left_anti",
    )
    checks.append(
        missing.agg(
            F.count(F.lit(1)).alias("dangling_lines"),
            F.count_distinct("sr_ticket_number", "sr_item_sk").alias("dangling_keys"),
        ).select(F.lit("sr_ticket_number").alias("ref_column"), "dangling_lines", "dangling_keys")
    )
    return _union(checks)


def estimate_key_cardinality(spark: SparkSession, root: str, sketch_bits: int = 15) -> DataFrame:
    """HyperLogLog estimate of distinct row keys per column-keyed load."""
    frames = []
    for name in LOAD_ORDER:
        s = spec(name)
        if s.position_keyed:
            continue
        fields = split_fields(F.col("line"))
        keys = (
            _all_stem_lines(spark, root, name)
            .select(fields.alias(FIELDS))
            .where(F.size(FIELDS) == s.n_fields)
            .select(_int_or_zero(raw_field(F.col(FIELDS), s.columns.index(s.column(s.key)))).alias("_k"))
        )
        frames.append(
            keys.agg(F.hll_sketch_estimate(F.hll_sketch_agg("_k", sketch_bits)).cast("double").alias("approx_keys")).select(
                F.lit(name).alias("tbl"), "approx_keys"
            )
        )
    return _union(frames)


def strict_clickstream_parse(spark: SparkSession, root: str) -> DataFrame:
    """Click lines that strict mode rejects (every field must be an integer)."""
    s = spec("web_clickstreams")
    lines = _all_stem_lines(spark, root, "web_clickstreams")
    reason = strict_problem(split_fields(F.col("line")), s.n_fields)
    return lines.select("shard", "line_no", reason.alias("reason")).where(F.col("reason").isNotNull())
