import datetime as dt
import os

from pyspark.sql import functions as F

from cellload.plans import regions, reports, store_jobs
from cellload.sources.text_shards import scan_shard_range
from tests.helpers import binkey, write_line_table

SALE = "{d}|1|{item}|{cust}|1|1|1|1|1|{ticket}|1|1.00|1.00|1.00|1.00|1.00|1.00|1.00|1.00|1.00|1.00|1.00|1.00"


def test_late_sales_lines_matches_brute_force(spark, tmp_root):
    dates = [10, 30, 25, 22, "", 40, 31, 33, 45, 20, 38]
    lines = [(1 + i // 4, 1 + i % 4, SALE.format(d=d, item=1, cust=1, ticket=i)) for i, d in enumerate(dates)]
    write_line_table(spark, tmp_root, "store_sales_lines", lines)
    got = {(r.shard, r.line_no, r.sold_date_sk, r.watermark) for r in reports.late_sales_lines(spark, tmp_root).collect()}
    expected, m = set(), None
    for shard, line_no, line in sorted(lines):
        raw = line.split("|")[0]
        if raw == "":
            continue
        d = int(raw)
        if m is not None and d < m - 7:
            expected.add((shard, line_no, d, m - 7))
        m = d if m is None else max(m, d)
    assert got == expected and expected


def test_key_collisions_and_top_keys(spark, tmp_root):
    lines = [(1, 1, SALE.format(d=5, item=1, cust=1, ticket=1)), (1, 2, SALE.format(d=5, item=2, cust=1, ticket=2)),
             (2, 1, SALE.format(d="", item=3, cust=1, ticket=3)), (2, 2, SALE.format(d=5, item=4, cust=1, ticket=4)),
             (3, 1, SALE.format(d=0, item=5, cust=1, ticket=5))]
    for t in ("store_sales_lines", "store_returns_lines", "web_sales_lines", "clickstream_lines"):
        write_line_table(spark, tmp_root, t, lines if t == "store_sales_lines" else [])
    got = {(r.tbl, r.row_key, r.lines, r.win_shard, r.win_line_no) for r in reports.key_collision_report(spark, tmp_root).collect()}
    assert got == {("store_sales", "0b101", 3, 2, 2), ("store_sales", "0b0", 2, 3, 1)}
    top = [(r.rank, r.row_key, r.lines) for r in reports.top_keys_by_lines(spark, tmp_root).where("tbl = 'store_sales'").orderBy("rank").collect()]
    assert top == [(1, "0b101", 3), (2, "0b0", 2)]


def test_dedupe_and_shard_sizes(spark, tmp_root):
    for t in ("store_sales_lines", "store_returns_lines", "web_sales_lines", "inventory_lines", "review_lines"):
        write_line_table(spark, tmp_root, t, [])
    write_line_table(spark, tmp_root, "clickstream_lines", [(2, 1, "a|é"), (1, 5, "a|é"), (3, 1, "a|é"), (3, 2, "A|é")])
    for t in ("dim_lines", "calendar_lines"):
        write_line_table(spark, tmp_root, t, [], with_stem=True)
    d = [tuple(r) for r in reports.dedupe_repeated_lines(spark, tmp_root).collect()]
    assert d == [("web_clickstreams", 1, 5, 3)]
    sizes = {(r.shard, r.lines, r.file_bytes, r.max_line_bytes) for r in reports.shard_size_report(spark, tmp_root).collect()}
    assert sizes == {(1, 1, 5, 4), (2, 1, 5, 4), (3, 2, 10, 4)}


def test_dedupe_reads_each_table_once(spark, tmp_root):
    for t in ("store_sales_lines", "store_returns_lines", "web_sales_lines", "inventory_lines", "review_lines"):
        write_line_table(spark, tmp_root, t, [(1, 1, "a"), (2, 7, "a "), (2, 8, ""), (2, 9, None)])
    write_line_table(spark, tmp_root, "clickstream_lines", [(2, 1, None), (1, 5, None), (3, 1, ""), (None, 2, ""), (4, 4, "x"), (4, 4, "x")])
    rows = [("item", 1, 1, "a"), ("store", 1, 1, "a"), ("item", 2, 1, "a"), (None, 1, 1, "b"), (None, 1, 2, "b")]
    write_line_table(spark, tmp_root, "dim_lines", rows, with_stem=True)
    write_line_table(spark, tmp_root, "calendar_lines", [("reason", None, 1, "a"), ("reason", 1, None, "a")], with_stem=True)
    found = reports.dedupe_repeated_lines(spark, tmp_root)
    assert {tuple(r) for r in found.collect()} == {
        ("web_clickstreams", 1, 5, 2), ("web_clickstreams", 3, 1, 2), ("web_clickstreams", 4, 4, 2), ("item", 1, 1, 2), ("reason", None, None, 2)}
    assert found._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 2 * 8  # a final and an initial plan


def test_strict_parse(spark, tmp_root):
    write_line_table(spark, tmp_root, "clickstream_lines",
                     [(1, 1, "1|2|3|4|5|6|7"), (1, 2, "1|2|3||5|6|7"), (1, 3, "1|2|3|+4|5|6|7"),
                      (1, 4, "1|2|3"), (1, 5, "1|2|3|99999999999999999999|5|6|7")])
    got = {(r.line_no, r.reason) for r in reports.strict_clickstream_parse(spark, tmp_root).collect()}
    assert got == {(2, "empty"), (3, "not_integer"), (4, "field_count"), (5, "not_integer")}


def _prior(spark, root, rows):
    spark.createDataFrame(rows, "tbl string, row_key string, family string, qualifier string, ts timestamp_ntz, value binary") \
        .write.mode("overwrite").parquet(os.path.join(root, "prior_cells.parquet"))


def test_store_versions(spark, tmp_root):
    t = lambda d, h=0: dt.datetime(2005, 1, d, h)
    rows = [
        ("item", "0b10", "str", "i_item_id", t(1), bytearray(b"old")),
        ("item", "0b10", "str", "i_item_id", t(3), bytearray(b"new")),
        ("item", "0b10", "str", "i_item_id", t(3), bytearray(b"new")),
        ("item", "0b10", "str", "i_item_id", t(2), bytearray(b"mid")),
        ("item", "0b10", "int", "i_brand_id", t(1), bytearray(b"\x07\x00\x00\x00")),
        ("item", "0b10111", "str", "i_item_id", t(1), bytearray(b"")),
        ("item", "0b11", "str", "i_item_id", t(1), bytearray(b"x")),
        ("item", "0b1", "str", "i_item_id", t(1), bytearray(b"y")),
    ]
    _prior(spark, tmp_root, rows)
    latest = {(r.row_key, r.qualifier): bytes(r.value) for r in store_jobs.latest_cells(spark, tmp_root).collect()}
    assert latest[("0b10", "i_item_id")] == b"new" and latest[("0b10111", "i_item_id")] == b""
    as_of = {(r.row_key, r.qualifier): bytes(r.value) for r in store_jobs.cells_as_of(spark, tmp_root, t(2, 12)).collect()}
    assert as_of[("0b10", "i_item_id")] == b"mid"
    pruned = sorted(r.ts.day for r in store_jobs.prune_old_versions(spark, tmp_root).where("row_key = '0b10' and qualifier = 'i_item_id'").collect())
    assert pruned == [2, 3]
    scan = {r.row_key for r in store_jobs.scan_key_range(spark, tmp_root).collect()}
    assert scan == {"0b10", "0b10111"}
    partial = [(r.row_key, r.missing) for r in store_jobs.find_partial_rows(spark, tmp_root).collect()]
    assert partial == [("0b10", 1)]
    back = {r.i_item_sk: (r.i_item_id, r.i_brand_id, r.i_class_id) for r in store_jobs.read_back_item(spark, tmp_root).collect()}
    assert back[2] == ("new", 7, None) and back[23] == (None, None, None)
    counts = {(r.family): (r.n_rows, r.n_cells, r.n_empty, r.value_bytes) for r in store_jobs.family_cell_counts(spark, tmp_root).collect()}
    assert counts["str"] == (4, 4, 1, 5)


def test_text_shards_scan_numbers_lines(spark, tmp_root):
    stem_dir = os.path.join(tmp_root, "reason")
    os.makedirs(stem_dir)
    expected = []
    for shard, n in ((1, 3), (2, 0), (100, 2500)):
        with open(os.path.join(stem_dir, f"reason_{shard:02d}.dat"), "w") as f:
            for i in range(n):
                line = "" if i == 1 else f"{shard}-{i}|x"
                f.write(line + "\n")
                expected.append((shard, i + 1, line))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        got = {tuple(r) for r in scan_shard_range(spark, tmp_root, "reason", [1, 2, 100]).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == set(expected)


def test_text_shards_are_numbered_without_a_shuffle(spark, tmp_root):
    os.makedirs(os.path.join(tmp_root, "reason"))
    with open(os.path.join(tmp_root, "reason", "reason_01.dat"), "w") as f:
        f.writelines(f"{i}|x\n" for i in range(5000))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10000")  # less than the lines take
    try:
        lines = scan_shard_range(spark, tmp_root, "reason", [1])
        plan = lines._jdf.queryExecution().executedPlan().toString()
        assert lines.where("line = concat(line_no - 1, '|x')").count() == 5000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_region_files_cover_every_cell_in_order(spark, tmp_root):
    rows = [(binkey(k), "long", q, bytearray(b"v")) for k in range(1, 40) for q in ("a", "b")]
    cells = spark.createDataFrame(rows, "row_key string, family string, qualifier string, value binary")
    out = regions.sorted_cell_files(cells, regions.CLICK_SPLITS, os.path.join(tmp_root, "files")).collect()
    assert len(out) == len(rows)
    by_region = {}
    for r in out:
        by_region.setdefault(r.region, []).append((r.seq, (r.row_key, r.family, r.qualifier)))
    for reg, items in by_region.items():
        items.sort()
        assert [s for s, _ in items] == list(range(len(items)))
        keys = [k for _, k in items]
        assert keys == sorted(keys, key=lambda k: (k[0].encode(), k[1], k[2]))
    splits = regions.split_points(cells, 4).collect()
    assert [r.region for r in splits] == [1, 2, 3]
