"""Customers joined with what their keys lead to, as wide rows of one table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.encode import to_cells
from ..operators.parse import type_lines
from ..functions.keys import binary_key
from ..sinks.cell_store import CellStore
from ..sources.line_tables import read_stem_lines
from ..spec import TableSpec, parse_columns
from ..tables import EXTRA_SPECS, spec
from .load import last_lines
from .store_jobs import read_back

PROFILES = TableSpec("customer_profiles", "customer", parse_columns("""
    c_customer_sk BIGINT NOT NULL, c_customer_id STRING, c_first_name STRING, c_last_name STRING,
    c_email_address STRING, ca_city STRING, ca_state STRING, ca_zip STRING, cd_gender STRING,
    cd_marital_status STRING, cd_education_status STRING, hd_buy_potential STRING, hd_dep_count INT,
    ib_lower_bound INT, ib_upper_bound INT"""), key="c_customer_sk")

#: Each reference and the table and key that it leads to.
LOOK_UPS = (
    ("c_current_addr_sk", spec("customer_address"), "ca_address_sk"),
    ("c_current_cdemo_sk", spec("customer_demographics"), "cd_demo_sk"),
    ("c_current_hdemo_sk", EXTRA_SPECS["household_demographics"], "hd_demo_sk"),
    ("hd_income_band_sk", spec("income_band"), "ib_income_band_sk"),
)


def current_rows(spark: SparkSession, root: str, s: TableSpec, key: str) -> DataFrame:
    """One typed row for each key: that of its last line.  Empty references stay null."""
    references = frozenset(r for r, _, _ in LOOK_UPS) & {c.name for c in s.columns}
    s = replace(s, key=key, shards=None, keep_null=s.keep_null | references)
    return type_lines(last_lines(read_stem_lines(spark, root, s.stem), s), s)


def customer_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One row for each customer, with nulls where a reference is empty or leads nowhere."""
    rows = current_rows(spark, root, spec("customer"), "c_customer_sk")
    for reference, s, key in LOOK_UPS:
        # Each side has a key once, so no customer is dropped or doubled.
        rows = rows.join(current_rows(spark, root, s, key), F.col(reference) == F.col(key), "left")
    return rows.select(*[c.name for c in PROFILES.columns])


def load_customer_profiles(spark: SparkSession, root: str, store: CellStore | None = None) -> DataFrame:
    """Write all profiles to table ``customer_profiles`` and read them back as typed rows."""
    store = store or CellStore.fresh(spark)
    store.create_table(PROFILES.name, PROFILES.families)
    rows = customer_profiles(spark, root).withColumn("row_key", binary_key(F.col("c_customer_sk")))
    store.write_cells(to_cells(rows.sortWithinPartitions("row_key"), PROFILES), PROFILES.name, in_order=True)
    return read_back(store.visible(PROFILES.name).withColumn("ts", F.lit(0)), PROFILES)


# Reference SQL (DuckDB dialect, one view per input table) stating what the job above returns.
_LAST = """SELECT arg_max(string_split(line, '|'), shard * 4294967296 + line_no) AS f
  FROM {0} WHERE {1} GROUP BY CAST(coalesce(nullif(split_part(line, '|', 1), ''), '0') AS BIGINT)"""

CUSTOMER_PROFILES_SQL = f"""
WITH c AS ({_LAST.format("dim_lines", "stem = 'customer'")}), ca AS ({_LAST.format("dim_lines", "stem = 'customer_address'")}),
cd AS ({_LAST.format("calendar_lines", "stem = 'customer_demographics'")}), ib AS ({_LAST.format("calendar_lines", "stem = 'income_band'")}),
hd AS ({_LAST.format("household_demographics_lines", "true")})
SELECT CAST(c.f[1] AS BIGINT) AS c_customer_sk, nullif(c.f[2], '') AS c_customer_id, nullif(c.f[9], '') AS c_first_name,
  nullif(c.f[10], '') AS c_last_name, nullif(c.f[17], '') AS c_email_address, nullif(ca.f[7], '') AS ca_city,
  nullif(ca.f[9], '') AS ca_state, nullif(ca.f[10], '') AS ca_zip, nullif(cd.f[2], '') AS cd_gender,
  nullif(cd.f[3], '') AS cd_marital_status, nullif(cd.f[4], '') AS cd_education_status, nullif(hd.f[3], '') AS hd_buy_potential,
  CAST(coalesce(nullif(hd.f[4], ''), left('0', len(hd.f))) AS INT) AS hd_dep_count,
  CAST(coalesce(nullif(ib.f[2], ''), left('0', len(ib.f))) AS INT) AS ib_lower_bound,
  CAST(coalesce(nullif(ib.f[3], ''), left('0', len(ib.f))) AS INT) AS ib_upper_bound
FROM c LEFT JOIN ca ON nullif(c.f[5], '') = ca.f[1] LEFT JOIN cd ON nullif(c.f[3], '') = cd.f[1]
  LEFT JOIN hd ON nullif(c.f[4], '') = hd.f[1] LEFT JOIN ib ON nullif(hd.f[2], '') = ib.f[1]
"""
