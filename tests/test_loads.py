import os

import pytest
from pyspark.sql import functions as F

from cellload.plans import loads
from cellload.plans.load import LoadError, load_table
from cellload.sinks.cell_store import CellStore
from cellload.tables import position_keyed, spec
from tests.helpers import binkey, expected_cells, write_line_table


def _cells(df):
    return {(r.row_key, r.family, r.qualifier, bytes(r.value)) for r in df.collect()}


def _reason_store(spark, root, lines):
    write_line_table(spark, root, "calendar_lines", [("reason", s, n, l) for s, n, l in lines], with_stem=True)
    return CellStore(spark, os.path.join(root, "store"))


def test_reason_edge_records(spark, tmp_root):
    lines = [
        (1, 1, "5|R5|Too late"),
        (1, 2, "6|R6|"),
        (1, 3, "|R0|no key"),
        (2, 1, "-5|R|x"),
        (2, 2, '7|R7| "é"'),
    ]
    store = _reason_store(spark, tmp_root, lines)
    got = _cells(loads.load_reason(spark, tmp_root, store))
    assert got == expected_cells(spec("reason"), lines)
    assert ("0b101", "str", "r_reason_id", b"R5") in got
    assert ("0b110", "str", "r_reason_desc", b"") in got
    assert ("0b0", "str", "r_reason_id", b"R0") in got
    assert ("-0b101", "str", "r_reason_desc", b"x") in got
    assert ("0b111", "str", "r_reason_desc", ' "é"'.encode()) in got


@pytest.mark.parametrize(
    "bad",
    ["8||x", "9|R9", "9|R9|x|", '9|R9|"a|b"', "x|R9|y", ""],
)
def test_reason_bad_line_fails_and_writes_nothing(spark, tmp_root, bad):
    # Made-up records for the test: one valid line, then a malformed one.
    store = _reason_store(spark, tmp_root, [(1, 1, "5|R5|ok"), (1, 2, bad)])
    with pytest.raises(LoadError):
        load_table(spark, tmp_root, spec("reason"), store)
    assert store.versions("reason").count() == 0
    report = store.reports().collect()
    assert report[0].status == "failed" and report[0].lines_read == 2


def test_income_band_ordinal_keys_and_overflow(spark, tmp_root):
    lines = [(1, 1, "1|0|10000"), (1, 2, "2|10001|20000"), (2, 1, "3||")]
    write_line_table(spark, tmp_root, "calendar_lines", [("income_band", *r) for r in lines], with_stem=True)
    store = CellStore(spark, os.path.join(tmp_root, "store"))
    got = _cells(loads.load_income_band(spark, tmp_root, store))
    assert got == expected_cells(spec("income_band"), lines)
    assert ("0b10", "int", "ib_lower_bound", b"\x00\x00\x00\x00") in got
    for bad in ("4|12.50|1", "4|2147483648|1"):
        write_line_table(spark, tmp_root, "calendar_lines",
                         [("income_band", *r) for r in lines] + [("income_band", 3, 1, bad)], with_stem=True)
        with pytest.raises(LoadError):
            load_table(spark, tmp_root, spec("income_band"), CellStore(spark, os.path.join(tmp_root, bad)))


def test_clickstream_keep_null_and_last_write(spark, tmp_root):
    lines = [(1, 1, "1|10|20|||3|"), (1, 2, "2|10|20|5|6|3|7"), (3, 1, "1|11|21|1|2|3|4")]
    write_line_table(spark, tmp_root, "clickstream_lines", lines)
    store = CellStore(spark, os.path.join(tmp_root, "store"))
    got = _cells(loads.load_web_clickstreams(spark, tmp_root, store))
    assert got == expected_cells(spec("web_clickstreams"), lines)
    first_only = expected_cells(spec("web_clickstreams"), lines[:1])
    assert ("0b1", "long", "wcs_sales_sk", b"") in first_only
    rep = store.reports().first()
    assert (rep.lines_read, rep.rows_overwritten, rep.cells_written) == (3, 1, 12)


def test_product_reviews_dates(spark, tmp_root):
    lines = [
        (1, 1, "1|2001-02-03|10:00:00|5|7|||Good"),
        (1, 2, "2||10:00:00|5|7|1|1|Good"),
    ]
    write_line_table(spark, tmp_root, "review_lines", lines)
    store = CellStore(spark, os.path.join(tmp_root, "store"))
    got = _cells(loads.load_product_reviews(spark, tmp_root, store))
    assert got == expected_cells(spec("product_reviews"), lines)
    assert ("0b1", "date", "pr_review_date", b"2001-02-03") in got
    assert ("0b10", "date", "pr_review_date", b"") in got
    write_line_table(spark, tmp_root, "review_lines", lines + [(2, 1, "3|2001-02-30|10:00:00|5|7|1|1|Good")])
    with pytest.raises(LoadError):
        load_table(spark, tmp_root, spec("product_reviews"), CellStore(spark, os.path.join(tmp_root, "s2")))


def test_date_dim_null_date_is_none_text(spark, tmp_root):
    fields = ["7", "D7", ""] + ["1"] * 11 + ["Mon", "Q", "N", "N", "N"] + ["1"] * 4 + ["N"] * 5
    lines = [(1, 1, "|".join(fields))]
    write_line_table(spark, tmp_root, "calendar_lines", [("date_dim", *lines[0])], with_stem=True)
    got = _cells(loads.load_date_dim(spark, tmp_root, CellStore(spark, os.path.join(tmp_root, "s"))))
    assert ("0b0", "str", "d_date", b"None") in got
    assert len(got) == 28


def test_position_keys_follow_file_order_with_gaps(spark, tmp_root):
    # Shards given out of order, with gaps in line numbers and a shard above 99.
    lines = []
    for shard, count in ((100, 30), (2, 2000), (7, 5)):
        for i in range(count):
            line_no = i * 3 + 1 if shard == 2 else i + 1
            lines.append((shard, line_no, f"{shard * 100000 + i}|{i % 50}|1|{i}"))
    write_line_table(spark, tmp_root, "inventory_lines", lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = _cells(loads.load_inventory(spark, tmp_root, CellStore(spark, os.path.join(tmp_root, "s"))))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == expected_cells(spec("inventory"), lines)


def test_lossless_variant_keeps_every_line(spark, tmp_root):
    base = "2451548|52577|{i}|108|2060|4891|148|1|1|{i}|59|22.24|28.14|12.65|913.91|746.35|1312.16|1660.26|52.24|0.00|746.35|798.59|-565.81"
    lines = [(1 + i // 4, 1 + i % 4, base.format(i=i)) for i in range(10)]
    write_line_table(spark, tmp_root, "store_sales_lines", lines)
    by_date = _cells(loads.load_store_sales(spark, tmp_root, CellStore(spark, os.path.join(tmp_root, "a"))))
    by_pos = _cells(loads.load_store_sales_by_position(spark, tmp_root, CellStore(spark, os.path.join(tmp_root, "b"))))
    assert by_date == expected_cells(spec("store_sales"), lines)
    assert len(by_date) == 22
    assert by_pos == expected_cells(position_keyed("store_sales"), lines)
    assert len(by_pos) == 230


def test_reload_replaces_and_keeps_other_cells(spark, tmp_root):
    lines = [(1, 1, "5|R5|first"), (1, 2, "6|R6|six")]
    store = _reason_store(spark, tmp_root, lines)
    load_table(spark, tmp_root, spec("reason"), store)
    write_line_table(spark, tmp_root, "calendar_lines", [("reason", 1, 1, "5|R5|")], with_stem=True)
    load_table(spark, tmp_root, spec("reason"), store)
    got = _cells(store.visible("reason"))
    assert ("0b101", "str", "r_reason_desc", b"") in got
    assert ("0b110", "str", "r_reason_desc", b"six") in got


def test_rerun_under_same_load_name_is_idempotent(spark, tmp_root):
    lines = [(1, 1, "5|R5|first")]
    store = _reason_store(spark, tmp_root, lines)
    load_table(spark, tmp_root, spec("reason"), store, load="nightly")
    load_table(spark, tmp_root, spec("reason"), store, load="nightly")
    assert store.versions("reason").count() == 2
