import os

import duckdb
import pytest

from cellload.plans import profiles, purchases, sales, store_jobs, visits

CASES = {
    "latest_cells": (store_jobs.latest_cells, store_jobs.LATEST_CELLS_SQL),
    "cells_as_of": (store_jobs.cells_as_of, store_jobs.CELLS_AS_OF_SQL),
    "family_cell_counts": (store_jobs.family_cell_counts, store_jobs.FAMILY_CELL_COUNTS_SQL),
    "scan_key_range": (store_jobs.scan_key_range, store_jobs.SCAN_KEY_RANGE_SQL),
    "items_bought_together": (sales.items_bought_together, sales.ITEMS_BOUGHT_TOGETHER_SQL),
    "item_pair_returns": (sales.item_pair_returns, sales.ITEM_PAIR_RETURNS_SQL),
    "item_net_sales": (sales.item_net_sales, sales.ITEM_NET_SALES_SQL),
    "customer_profiles": (profiles.load_customer_profiles, profiles.CUSTOMER_PROFILES_SQL),
    "customer_purchases": (purchases.load_customer_purchases, purchases.CUSTOMER_PURCHASES_SQL),
    "monthly_category_sales": (purchases.monthly_category_sales, purchases.MONTHLY_CATEGORY_SALES_SQL),
    "competitor_price_effect": (purchases.competitor_price_effect, purchases.COMPETITOR_PRICE_EFFECT_SQL),
    "click_sessions": (visits.click_sessions, visits.CLICK_SESSIONS_SQL),
}


def _norm(v):
    return bytes(v) if isinstance(v, (bytes, bytearray, memoryview)) else v


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, sf, name):
    root = os.path.join(data_dir, sf)
    job, sql = CASES[name]
    result = job(spark, root)
    con = duckdb.connect()
    for file in os.listdir(root):
        con.execute(f"CREATE VIEW {file.removesuffix('.parquet')} AS SELECT * FROM read_parquet('{root}/{file}')")
    stated = con.sql(sql)
    assert result.columns == stated.columns
    got, want = (sorted((tuple(_norm(v) for v in r) for r in rows), key=repr) for rows in (result.collect(), stated.fetchall()))
    assert got == want
