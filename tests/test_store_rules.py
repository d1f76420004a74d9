"""Declared families, line positions, region files and single-table failures."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cellload.functions.keys import binary_key, key_value
from cellload.operators.keys import attach_ordinal, block_stats, shard_offsets
from cellload.plans import jobs, loads, regions
from cellload.plans.load import LoadError, cells_of, load_lines
from cellload.sinks import CellStore
from cellload.tables import spec

from tests.helpers import expected_cells, write_line_table


def test_positions_are_exact_with_and_without_gaps(spark):
    lines = [(1, n) for n in range(1, 6)] + [(3, n) for n in (1, 2, 70_000, 70_005, 140_000)] + [(100, n) for n in (1, 2)]
    df = spark.createDataFrame(lines[::-1], "shard int, line_no int")
    stats = block_stats(df)
    rows = attach_ordinal(df, stats, shard_offsets(stats)).collect()
    assert {(r.shard, r.line_no): r._ordinal for r in rows} == {x: i for i, x in enumerate(lines)}


def test_lines_of_whole_shards_are_not_shuffled(spark):
    df = spark.range(1000).selectExpr("cast(id % 4 as int) AS shard", "cast(id div 4 as int) AS line_no")
    stats = block_stats(df).cache()
    plan = attach_ordinal(df, stats, shard_offsets(stats))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan.split("InMemoryRelation")[0]


def test_a_load_without_its_families_writes_nothing(spark, tmp_root):
    store, reason = CellStore(spark, tmp_root), spec("reason")
    store.create_tables(spark.createDataFrame([(reason.name, "long")], "tbl string, family string"))
    lines = spark.createDataFrame([(1, 1, "1|AAAA|late")], "shard int, line_no int, line string")
    with pytest.raises(LoadError, match="no column family str"):
        load_lines(lines, reason, store)
    assert cells_of(store, reason.name).count() == 0


def test_region_files_hold_their_range_in_order(spark, tmp_root):
    rows = [(1, i, f"{i}|5|6|||7|") for i in range(1, 40)]
    write_line_table(spark, tmp_root, "clickstream_lines", rows)
    path = f"{tmp_root}/files"
    written = regions.write_sorted_cell_files(spark, tmp_root, path)
    files = written.withColumn("file", F.input_file_name()).collect()
    assert len(files) == 39 * 6
    for region in {r.region for r in files}:
        own = [r for r in files if r.region == region]
        assert len({r.file for r in own}) == 1
        assert [r.seq for r in own] == list(range(len(own)))
        assert [(r.row_key, r.family, r.qualifier) for r in own] == sorted((r.row_key, r.family, r.qualifier) for r in own)


def test_a_region_is_sorted_in_parts_and_written_to_one_file(spark, tmp_root, monkeypatch):
    monkeypatch.setattr(regions, "SORTED_AT_ONCE", 7)
    keys = [f"0b{k:b}" for k in range(1, 60)]
    cells = spark.createDataFrame([(k, "long", q, b"v") for k in reversed(keys) for q in "ba"], "row_key string, family string, qualifier string, value binary")
    written = regions.sorted_cell_files(cells.repartition(5), ("0b11",), f"{tmp_root}/files")
    for region, own in ((0, [k for k in keys if k < "0b11"]), (1, [k for k in keys if k >= "0b11"])):
        files = [f for f in os.listdir(f"{tmp_root}/files/region={region}") if f.endswith(".parquet")]
        rows = pq.ParquetFile(f"{tmp_root}/files/region={region}/{files[0]}").read().to_pylist()
        assert len(files) == 1 and [r["seq"] for r in rows] == list(range(2 * len(own)))
        assert [(r["row_key"], r["qualifier"]) for r in rows] == [(k, q) for k in sorted(own) for q in "ab"]
    assert written.count() == 2 * len(keys)
    assert regions.sorted_cell_files(cells.where("false"), ("0b11",), f"{tmp_root}/none").collect() == []


def test_a_missing_input_fails_only_its_own_tables(spark, data_dir, tmp_path):
    root = tmp_path / "lines"
    shutil.copytree(f"{data_dir}/sf0.001", root, ignore=shutil.ignore_patterns("inventory_lines*", "documents*", "pages*"))
    report = {r.tbl: r.status for r in jobs.load_all_tables(spark, str(root)).collect()}
    assert {t for t, status in report.items() if status == "failed"} == {"inventory", "product_reviews"} and len(report) == 21


def test_every_long_survives_its_key(spark):
    values = [0, 5, -5, 2**63 - 1, -(2**63)]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    assert [r[0] for r in df.select(key_value(binary_key(F.col("v")))).collect()] == values


@pytest.mark.parametrize(("load", "table", "lines"), [
    (loads.load_ship_mode, "ship_mode", ["1|AAA|EXPRESS|AIR|UPS|x", "2|AAB||SEA||", "1|AAC|LIBRARY|AIR|DHL|y"]),
    (loads.load_customer_demographics, "customer_demographics", ["1|M|S|College|500|Good|0||2", "2|F|||||1|1|"]),
])
def test_loads_of_fixed_dimensions(spark, tmp_root, load, table, lines):
    rows = [(1, i, line) for i, line in enumerate(lines, 1)]
    write_line_table(spark, tmp_root, "calendar_lines", [(table, *r) for r in rows], with_stem=True)
    cells = {(r.row_key, r.family, r.qualifier, bytes(r.value)) for r in load(spark, tmp_root).collect()}
    assert cells == expected_cells(spec(table), rows)
