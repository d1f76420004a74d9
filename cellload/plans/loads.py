"""One job per table: load its stem from the line tables into a cell store.

Every job takes ``(spark, root)`` where ``root`` is the folder holding the
line tables, loads into ``store`` (a fresh store under the session's
warehouse when none is given) and returns the table's visible cells:
``row_key, family, qualifier, value``.  A bad line fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sinks.cell_store import CellStore
from ..tables import EXTRA_SPECS, position_keyed, spec
from .load import cells_of, load_table


def load_and_read(spark: SparkSession, root: str, table_spec, store: CellStore | None = None) -> DataFrame:
    store = store or CellStore.fresh(spark)
    load_table(spark, root, table_spec, store)
    return cells_of(store, table_spec.name)


def load_customer(spark: SparkSession, root: str, store: CellStore | None = None) -> DataFrame:
    """Customers, keyed by line position."""
    return load_and_read(spark, root, spec("customer"), store)


def load_customer_address(spark: SparkSession, root: str, store: CellStore | None = None) -> DataFrame:
    """Addresses keyed by ca_address_sk; the last line per key wins."""
    return load_and_read(spark, root, spec("customer_address"), store)


def load_customer_demographics(spark: SparkSession, root: str, store: CellStore | None = None) -> DataFrame:
    """Demographics from shard 1, keyed by line position."""
    return load_and_read(spark, root, spec("customer_demographics"), store)


def load_date_dim(spark: SparkSession, root: str, store: CellStore | None = None) -> DataFrame:
    """Calendar days from shard 1, keyed by line position; a null d_date is stored as 'None'."""
    return load_and_read(spark, root, spec("date_dim"), store)


def load_income_band(spark: SparkSession, root: str, store: CellStore | None = None) -> DataFrame:
    """Income bands, keyed by line position."""
    return load_and_read(spark, root, spec("income_band"), store)


def load_inventory(spark: SparkSession, root: str, store: CellStore | None = None) -> DataFrame:
    """Weekly stock levels, keyed by line position."""
    return load_and_read(spark, root, spec("inventory"), store)


def load_item(spark: SparkSession, root: str, store: CellStore | None = None) -> DataFrame:
    """Items keyed by i_item_sk; the last line per key wins."""
    return load_and_read(spark, root, spec("item"), store)


def load_item_marketprices(spark: SparkSession, root: str, store: CellStore | None = None) -> DataFrame:
    """Competitor prices (stem imp) keyed by imp_sk."""
    return load_and_read(spark, root, spec("item_marketprices"), store)


def load_product_reviews(spark: SparkSession, root: str, store: CellStore | None = None) -> DataFrame:
    """Reviews keyed by pr_review_sk; any malformed review line fails the load."""
    return load_and_read(spark, root, spec("product_reviews"), store)


def load_promotion(spark: SparkSession, root: str, store: CellStore | None = None) -> DataFrame:
    """Promotions keyed by p_promo_sk."""
    return load_and_read(spark, root, spec("promotion"), store)


def load_reason(spark: SparkSession, root: str, store: CellStore | None = None) -> DataFrame:
    """Return reasons keyed by r_reason_sk."""
    return load_and_read(spark, root, spec("reason"), store)


def load_ship_mode(spark: SparkSession, root: str, store: CellStore | None = None) -> DataFrame:
    """Ship modes keyed by sm_ship_mode_sk."""
    return load_and_read(spark, root, spec("ship_mode"), store)


def load_store(spark: SparkSession, root: str, store: CellStore | None = None) -> DataFrame:
    """Stores keyed by s_store_sk."""
    return load_and_read(spark, root, spec("store"), store)


def load_store_returns(spark: SparkSession, root: str, store: CellStore | None = None) -> DataFrame:
    """Returns keyed by return date: one visible row per day (the day's last line)."""
    return load_and_read(spark, root, spec("store_returns"), store)


def load_store_sales(spark: SparkSession, root: str, store: CellStore | None = None) -> DataFrame:
    """Sales keyed by sale date: one visible row per day (the day's last line)."""
    return load_and_read(spark, root, spec("store_sales"), store)


def load_time_dim(spark: SparkSession, root: str, store: CellStore | None = None) -> DataFrame:
    """Seconds of the day keyed by t_time_sk."""
    return load_and_read(spark, root, spec("time_dim"), store)


def load_warehouse(spark: SparkSession, root: str, store: CellStore | None = None) -> DataFrame:
    """Warehouses keyed by w_warehouse_sk."""
    return load_and_read(spark, root, spec("warehouse"), store)


def load_web_clickstreams(spark: SparkSession, root: str, store: CellStore | None = None) -> DataFrame:
    """Clicks keyed by wcs_click_sk; empty sale, item and user fields stay empty cells."""
    return load_and_read(spark, root, spec("web_clickstreams"), store)


def load_web_page(spark: SparkSession, root: str, store: CellStore | None = None) -> DataFrame:
    """Web pages keyed by wp_web_page_sk."""
    return load_and_read(spark, root, spec("web_page"), store)


def load_web_sales(spark: SparkSession, root: str, store: CellStore | None = None) -> DataFrame:
    """Web sales keyed by order number (the order's last line), key column kept as a cell."""
    return load_and_read(spark, root, spec("web_sales"), store)


def load_web_site(spark: SparkSession, root: str, store: CellStore | None = None) -> DataFrame:
    """Web sites keyed by web_site_sk."""
    return load_and_read(spark, root, spec("web_site"), store)


def load_store_sales_by_position(spark: SparkSession, root: str, store: CellStore | None = None) -> DataFrame:
    """Every sales line kept: keyed by line position instead of the sale date."""
    return load_and_read(spark, root, position_keyed("store_sales"), store)


def load_store_returns_by_position(spark: SparkSession, root: str, store: CellStore | None = None) -> DataFrame:
    """Every return line kept: keyed by line position instead of the return date."""
    return load_and_read(spark, root, position_keyed("store_returns"), store)


def load_web_sales_by_position(spark: SparkSession, root: str, store: CellStore | None = None) -> DataFrame:
    """Every web sales line kept: keyed by line position instead of the order number."""
    return load_and_read(spark, root, position_keyed("web_sales"), store)


def load_household_demographics(spark: SparkSession, root: str, store: CellStore | None = None) -> DataFrame:
    """Household types keyed by hd_demo_sk; the last line per key wins."""
    return load_and_read(spark, root, EXTRA_SPECS["household_demographics"], store)


def load_web_returns(spark: SparkSession, root: str, store: CellStore | None = None) -> DataFrame:
    """Returned web order lines, keyed by line position."""
    return load_and_read(spark, root, EXTRA_SPECS["web_returns"], store)
