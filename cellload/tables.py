"""Specs of the retail tables.

The column lists are the input schemas of the retail data set, in file
order; types and NOT NULL flags must stay exactly as written here, because
parsing, validation, families and cell bytes all follow from them.
"""

from __future__ import annotations

from .spec import TableSpec, parse_columns

# Input schemas of the 21 loadable tables, in file order.
SCHEMAS = {
    "customer": """
        c_customer_sk BIGINT NOT NULL, c_customer_id STRING NOT NULL, c_current_cdemo_sk BIGINT,
        c_current_hdemo_sk BIGINT, c_current_addr_sk BIGINT, c_first_shipto_date_sk BIGINT,
        c_first_sales_date_sk BIGINT, c_salutation STRING, c_first_name STRING, c_last_name STRING,
        c_preferred_cust_flag STRING, c_birth_day INT, c_birth_month INT, c_birth_year INT,
        c_birth_country STRING, c_login STRING, c_email_address STRING, c_last_review_date STRING""",
    "customer_address": """
        ca_address_sk BIGINT NOT NULL, ca_address_id STRING NOT NULL, ca_street_number STRING,
        ca_street_name STRING, ca_street_type STRING, ca_suite_number STRING, ca_city STRING,
        ca_county STRING, ca_state STRING, ca_zip STRING, ca_country STRING, ca_gmt_offset FLOAT,
        ca_location_type STRING""",
    "customer_demographics": """
        cd_demo_sk BIGINT NOT NULL, cd_gender STRING, cd_marital_status STRING, cd_education_status STRING,
        cd_purchase_estimate INT, cd_credit_rating STRING, cd_dep_count INT, cd_dep_employed_count INT,
        cd_dep_college_count INT""",
    "date_dim": """
        d_date_sk BIGINT NOT NULL, d_date_id STRING NOT NULL, d_date STRING, d_month_seq INT,
        d_week_seq INT, d_quarter_seq INT, d_year INT, d_dow INT, d_moy INT, d_dom INT, d_qoy INT,
        d_fy_year INT, d_fy_quarter_seq INT, d_fy_week_seq INT, d_day_name STRING, d_quarter_name STRING,
        d_holiday STRING, d_weekend STRING, d_following_holiday STRING, d_first_dom INT, d_last_dom INT,
        d_same_day_ly INT, d_same_day_lq INT, d_current_day STRING, d_current_week STRING,
        d_current_month STRING, d_current_quarter STRING, d_current_year STRING""",
    "income_band": """
        ib_income_band_sk BIGINT NOT NULL, ib_lower_bound INT, ib_upper_bound INT""",
    "inventory": """
        inv_date_sk BIGINT NOT NULL, inv_item_sk BIGINT NOT NULL, inv_warehouse_sk BIGINT,
        inv_quantity_on_hand INT""",
    "item": """
        i_item_sk BIGINT NOT NULL, i_item_id STRING NOT NULL, i_rec_start_date STRING,
        i_rec_end_date STRING, i_item_desc STRING, i_current_price FLOAT, i_wholesale_cost FLOAT,
        i_brand_id INT, i_brand STRING, i_class_id INT, i_class STRING, i_category_id INT,
        i_category STRING, i_manufact_id INT, i_manufact STRING, i_size STRING, i_formulation STRING,
        i_color STRING, i_units STRING, i_container STRING, i_manager_id INT, i_product_name STRING""",
    "item_marketprices": """
        imp_sk BIGINT NOT NULL, imp_item_sk BIGINT NOT NULL, imp_competitor STRING,
        imp_competitor_price DOUBLE, imp_start_date BIGINT, imp_end_date BIGINT""",
    "product_reviews": """
        pr_review_sk BIGINT NOT NULL, pr_review_date DATE, pr_review_time STRING,
        pr_review_rating INT NOT NULL, pr_item_sk BIGINT NOT NULL, pr_user_sk BIGINT, pr_order_sk BIGINT,
        pr_review_content STRING NOT NULL""",
    "promotion": """
        p_promo_sk BIGINT NOT NULL, p_promo_id STRING NOT NULL, p_start_date_sk BIGINT,
        p_end_date_sk BIGINT, p_item_sk BIGINT, p_cost DOUBLE, p_response_target INT, p_promo_name STRING,
        p_channel_dmail STRING, p_channel_email STRING, p_channel_catalog STRING, p_channel_tv STRING,
        p_channel_radio STRING, p_channel_press STRING, p_channel_event STRING, p_channel_demo STRING,
        p_channel_details STRING, p_purpose STRING, p_discount_active STRING""",
    "reason": """
        r_reason_sk BIGINT NOT NULL, r_reason_id STRING NOT NULL, r_reason_desc STRING""",
    "ship_mode": """
        sm_ship_mode_sk BIGINT NOT NULL, sm_ship_mode_id STRING NOT NULL, sm_type STRING, sm_code STRING,
        sm_carrier STRING, sm_contract STRING""",
    "store": """
        s_store_sk BIGINT NOT NULL, s_store_id STRING NOT NULL, s_rec_start_date DATE, s_rec_end_date DATE,
        s_closed_date_sk BIGINT, s_store_name STRING, s_number_employees INT, s_floor_space INT,
        s_hours STRING, s_manager STRING, s_market_id INT, s_geography_class STRING, s_market_desc STRING,
        s_market_manager STRING, s_division_id INT, s_division_name STRING, s_company_id INT,
        s_company_name STRING, s_street_number STRING, s_street_name STRING, s_street_type STRING,
        s_suite_number STRING, s_city STRING, s_county STRING, s_state STRING, s_zip STRING,
        s_country STRING, s_gmt_offset DOUBLE, s_tax_precentage DOUBLE""",
    "store_returns": """
        sr_returned_date_sk BIGINT, sr_return_time_sk BIGINT, sr_item_sk BIGINT NOT NULL,
        sr_customer_sk BIGINT, sr_cdemo_sk BIGINT, sr_hdemo_sk BIGINT, sr_addr_sk BIGINT,
        sr_store_sk BIGINT, sr_reason_sk BIGINT, sr_ticket_number BIGINT NOT NULL, sr_return_quantity INT,
        sr_return_amt DOUBLE, sr_return_tax DOUBLE, sr_return_amt_inc_tax DOUBLE, sr_fee DOUBLE,
        sr_return_ship_cost DOUBLE, sr_refunded_cash DOUBLE, sr_reversed_charge DOUBLE,
        sr_store_credit DOUBLE, sr_net_loss DOUBLE""",
    "store_sales": """
        ss_sold_date_sk BIGINT, ss_sold_time_sk BIGINT, ss_item_sk BIGINT NOT NULL, ss_customer_sk BIGINT,
        ss_cdemo_sk BIGINT, ss_hdemo_sk BIGINT, ss_addr_sk BIGINT, ss_store_sk BIGINT, ss_promo_sk BIGINT,
        ss_ticket_number BIGINT NOT NULL, ss_quantity INT, ss_wholesale_cost DOUBLE, ss_list_price DOUBLE,
        ss_sales_price DOUBLE, ss_ext_discount_amt DOUBLE, ss_ext_sales_price DOUBLE,
        ss_ext_wholesale_cost DOUBLE, ss_ext_list_price DOUBLE, ss_ext_tax DOUBLE, ss_coupon_amt DOUBLE,
        ss_net_paid DOUBLE, ss_net_paid_inc_tax DOUBLE, ss_net_profit DOUBLE""",
    "time_dim": """
        t_time_sk BIGINT NOT NULL, t_time_id STRING NOT NULL, t_time INT NOT NULL, t_hour INT, t_minute INT,
        t_second INT, t_am_pm STRING, t_shift STRING, t_sub_shift STRING, t_meal_time STRING""",
    "warehouse": """
        w_warehouse_sk BIGINT NOT NULL, w_warehouse_id STRING NOT NULL, w_warehouse_name STRING,
        w_warehouse_sq_ft INT, w_street_number STRING, w_street_name STRING, w_street_type STRING,
        w_suite_number STRING, w_city STRING, w_county STRING, w_state STRING, w_zip STRING,
        w_country STRING, w_gmt_offset DOUBLE""",
    "web_clickstreams": """
        wcs_click_sk BIGINT NOT NULL, wcs_click_date_sk BIGINT NOT NULL, wcs_click_time_sk BIGINT NOT NULL,
        wcs_sales_sk BIGINT, wcs_item_sk BIGINT, wcs_web_page_sk BIGINT NOT NULL, wcs_user_sk BIGINT""",
    "web_page": """
        wp_web_page_sk BIGINT NOT NULL, wp_web_page_id STRING NOT NULL, wp_rec_start_date DATE,
        wp_rec_end_date DATE, wp_creation_date_sk BIGINT, wp_access_date_sk BIGINT, wp_autogen_flag STRING,
        wp_customer_sk BIGINT, wp_url STRING, wp_type STRING, wp_char_count INT, wp_link_count INT,
        wp_image_count INT, wp_max_ad_count INT""",
    "web_sales": """
        ws_sold_date_sk BIGINT NOT NULL, ws_sold_time_sk BIGINT NOT NULL, ws_ship_date_sk BIGINT NOT NULL,
        ws_item_sk BIGINT NOT NULL, ws_bill_customer_sk BIGINT NOT NULL, ws_bill_cdemo_sk BIGINT NOT NULL,
        ws_bill_hdemo_sk BIGINT NOT NULL, ws_bill_addr_sk BIGINT NOT NULL,
        ws_ship_customer_sk BIGINT NOT NULL, ws_ship_cdemo_sk BIGINT NOT NULL,
        ws_ship_hdemo_sk BIGINT NOT NULL, ws_ship_addr_sk BIGINT NOT NULL, ws_web_page_sk BIGINT NOT NULL,
        ws_web_site_sk BIGINT NOT NULL, ws_ship_mode_sk BIGINT NOT NULL, ws_warehouse_sk BIGINT NOT NULL,
        ws_promo_sk BIGINT NOT NULL, ws_order_number BIGINT NOT NULL, ws_quantity INT NOT NULL,
        ws_wholesale_cost DOUBLE NOT NULL, ws_list_price DOUBLE NOT NULL, ws_sales_price DOUBLE NOT NULL,
        ws_ext_discount_amt DOUBLE NOT NULL, ws_ext_sales_price DOUBLE NOT NULL,
        ws_ext_wholesale_cost DOUBLE NOT NULL, ws_ext_list_price DOUBLE NOT NULL,
        ws_ext_tax DOUBLE NOT NULL, ws_coupon_amt DOUBLE NOT NULL, ws_ext_ship_cost DOUBLE NOT NULL,
        ws_net_paid DOUBLE NOT NULL, ws_net_paid_inc_tax DOUBLE NOT NULL,
        ws_net_paid_inc_ship DOUBLE NOT NULL, ws_net_paid_inc_ship_tax DOUBLE NOT NULL,
        ws_net_profit DOUBLE NOT NULL""",
    "web_site": """
        web_site_sk BIGINT NOT NULL, web_site_id STRING NOT NULL, web_rec_start_date DATE,
        web_rec_end_date DATE, web_name STRING, web_open_date_sk BIGINT, web_close_date_sk BIGINT,
        web_class STRING, web_manager STRING, web_mkt_id INT, web_mkt_class STRING, web_mkt_desc STRING,
        web_market_manager STRING, web_company_id INT, web_company_name STRING, web_street_number STRING,
        web_street_name STRING, web_street_type STRING, web_suite_number STRING, web_city STRING,
        web_county STRING, web_state STRING, web_zip STRING, web_country STRING, web_gmt_offset DOUBLE,
        web_tax_percentage DOUBLE""",
}

# Row key column of each column-keyed table; the other five are keyed by
# line position.
KEY_COLUMNS = {
    "customer_address": "ca_address_sk",
    "item": "i_item_sk",
    "item_marketprices": "imp_sk",
    "product_reviews": "pr_review_sk",
    "promotion": "p_promo_sk",
    "reason": "r_reason_sk",
    "ship_mode": "sm_ship_mode_sk",
    "store": "s_store_sk",
    "store_returns": "sr_returned_date_sk",
    "store_sales": "ss_sold_date_sk",
    "time_dim": "t_time_sk",
    "warehouse": "w_warehouse_sk",
    "web_clickstreams": "wcs_click_sk",
    "web_page": "wp_web_page_sk",
    "web_sales": "ws_order_number",
    "web_site": "web_site_sk",
}

# Numeric columns whose empty field is stored as an empty cell, not as 0.
KEEP_NULL = {
    "product_reviews": ("pr_user_sk", "pr_order_sk"),
    "store": ("s_closed_date_sk",),
    "web_clickstreams": ("wcs_sales_sk", "wcs_item_sk", "wcs_user_sk"),
}

# Stems that differ from the table name.
STEMS = {"item_marketprices": "imp"}

# Tables read from shard 1 only.
SINGLE_SHARD = ("customer_demographics", "date_dim")


def _build(name: str, *, key: str | None = "default") -> TableSpec:
    key_col = KEY_COLUMNS.get(name) if key == "default" else key
    return TableSpec(
        name=name,
        stem=STEMS.get(name, name),
        columns=parse_columns(SCHEMAS[name]),
        key=key_col,
        keep_key_cell=(name == "web_sales"),
        keep_null=frozenset(KEEP_NULL.get(name, ())),
        null_text=(("d_date", "None"),) if name == "date_dim" else (),
        shards=(1,) if name in SINGLE_SHARD else None,
    )


SPECS: dict[str, TableSpec] = {name: _build(name) for name in SCHEMAS}

LOAD_ORDER = tuple(sorted(SPECS))


def spec(name: str) -> TableSpec:
    return SPECS[name]


def position_keyed(name: str) -> TableSpec:
    """The lossless variant of a table: every line kept, keyed by position."""
    return _build(name, key=None)


# Tables loaded on request, outside the run over all tables.  Returned web
# orders repeat their keys, so their rows are keyed by position.
EXTRA_SPECS: dict[str, TableSpec] = {
    "household_demographics": TableSpec("household_demographics", "household_demographics", parse_columns("""
        hd_demo_sk BIGINT NOT NULL, hd_income_band_sk BIGINT, hd_buy_potential STRING,
        hd_dep_count INT, hd_vehicle_count INT"""), key="hd_demo_sk"),
    "web_returns": TableSpec("web_returns", "web_returns", parse_columns("""
        wr_returned_date_sk BIGINT, wr_returned_time_sk BIGINT, wr_item_sk BIGINT NOT NULL,
        wr_refunded_customer_sk BIGINT, wr_refunded_cdemo_sk BIGINT, wr_refunded_hdemo_sk BIGINT,
        wr_refunded_addr_sk BIGINT, wr_returning_customer_sk BIGINT, wr_returning_cdemo_sk BIGINT,
        wr_returning_hdemo_sk BIGINT, wr_returning_addr_sk BIGINT, wr_web_page_sk BIGINT,
        wr_reason_sk BIGINT, wr_order_number BIGINT NOT NULL, wr_return_quantity INT, wr_return_amt FLOAT,
        wr_return_tax FLOAT, wr_return_amt_inc_tax FLOAT, wr_fee FLOAT, wr_return_ship_cost FLOAT,
        wr_refunded_cash FLOAT, wr_reversed_charge FLOAT, wr_account_credit FLOAT, wr_net_loss FLOAT""")),
}
