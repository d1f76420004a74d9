"""Store-level jobs: table creation, all-table loads, merges, reruns, checks."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.parse import REASON, parse_lines
from ..sinks.cell_store import CellStore
from ..sources.line_tables import read_stem_lines, read_table
from ..sources.text_shards import scan_shard_range, shard_numbers
from ..spec import TableSpec
from ..tables import LOAD_ORDER, SPECS, spec
from .load import (LoadResult, cells_in_order, cells_of, column_keyed_cells, last_lines, load_lines, load_table,
                   missing_families, stem_lines)
from .store_jobs import newest, prior_cells

UNLOADED = ("household_demographics", "web_returns")


def family_declarations(spark: SparkSession, root: str) -> DataFrame:
    """Families per target: the types each load writes; family_decl for the rest."""
    loaded = spark.createDataFrame(
        [(s.name, f) for s in SPECS.values() for f in s.families], "tbl string, family string"
    )
    others = read_table(spark, root, "family_decl").where(F.col("tbl").isin(list(UNLOADED)))
    return loaded.unionByName(others.select("tbl", "family"))


def create_cell_tables(spark: SparkSession, root: str, store: CellStore | None = None) -> DataFrame:
    """Create every target table with its families; existing tables are untouched."""
    store = store or CellStore.fresh(spark)
    return store.create_tables(family_declarations(spark, root))


REPORT_COLUMNS = ("tbl", "status", "lines_read", "rows_overwritten", "cells_written")


def run_loads(specs: Iterable[TableSpec], lines_of: Callable[[TableSpec], DataFrame], store: CellStore,
              parallel: int = 4) -> list[LoadResult]:
    """Load tables independently, as concurrent Spark jobs.

    A failing load writes nothing that readers see and doesn't stop the others.
    """
    def run(s: TableSpec) -> LoadResult:
        try:
            return load_lines(lines_of(s), s, store, raise_on_bad=False)
        except Exception as e:  # one table's trouble must not stop the others
            store.add_report(store.begin(s.name), "failed", None, None, None)
            return LoadResult(s.name, "failed", error=str(e), store=store)

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        return list(pool.map(run, specs))


def load_all_tables(spark: SparkSession, root: str, store: CellStore | None = None) -> DataFrame:
    """Create the tables, then run all 21 loads; one report row each."""
    store = store or CellStore.fresh(spark)
    store.create_tables(family_declarations(spark, root))
    results = run_loads(SPECS.values(), lambda s: stem_lines(spark, root, s), store)
    rows = [(r.table, r.status, r.lines_read, r.rows_overwritten, r.cells_written) for r in results]
    return spark.createDataFrame(
        rows, "tbl string, status string, lines_read bigint, rows_overwritten bigint, cells_written bigint"
    )


def load_text_shards(spark: SparkSession, root: str, store: CellStore | None = None) -> DataFrame:
    """Load all 21 tables from raw text files ``<root>/<stem>/<stem>_NN.dat``.

    Tables with a fixed shard list need just those files, the others take every shard there is.
    Returns the cells of all tables that loaded, with the table as ``tbl``.
    """
    store = store or CellStore.fresh(spark)
    for s in SPECS.values():
        store.create_table(s.name, s.families)

    def lines(s: TableSpec) -> DataFrame:
        return scan_shard_range(spark, root, s.stem, s.shards or shard_numbers(spark, root, s.stem))

    loaded = [r.table for r in run_loads(SPECS.values(), lines, store) if r.status == "loaded"]
    frames = [cells_of(store, t).select(F.lit(t).alias("tbl"), "*") for t in loaded]
    nothing = spark.createDataFrame([], "tbl string, row_key string, family string, qualifier string, value binary")
    return reduce(DataFrame.unionByName, frames, nothing)


def strict_load_all_tables(spark: SparkSession, root: str, store: CellStore | None = None) -> DataFrame:
    """Run all 21 loads with every integer field required, so that no key or count is invented.

    Returns ``tbl, status, bad_lines, cells_written``.
    """
    store = store or CellStore.fresh(spark)
    specs = [replace(s, strict=True) for s in SPECS.values()]
    for s in specs:
        store.create_table(s.name, s.families)
    results = run_loads(specs, lambda s: stem_lines(spark, root, s), store)
    failed = [s for s, r in zip(specs, results, strict=True) if r.status == "failed"]
    counts = [parse_lines(stem_lines(spark, root, s), s).agg(F.count(REASON).alias("n")).select(F.lit(s.name).alias("tbl"), "n")
              for s in failed]
    bad = {r.tbl: r.n for r in reduce(DataFrame.unionByName, counts).collect()} if counts else {}
    rows = [(r.table, r.status, bad.get(r.table, 0), r.cells_written) for r in results]
    return spark.createDataFrame(rows, "tbl string, status string, bad_lines bigint, cells_written bigint")


def load_report(spark: SparkSession, root: str, store: CellStore | None = None) -> DataFrame:
    """Run all loads, then read the reports that the store keeps of them."""
    store = store or CellStore.fresh(spark)
    load_all_tables(spark, root, store)
    return store.reports().select(*REPORT_COLUMNS)


def visible_row_counts(spark: SparkSession, root: str, store: CellStore | None = None) -> DataFrame:
    """Run all loads, then count the distinct row keys in every table of the store."""
    store = store or CellStore.fresh(spark)
    load_all_tables(spark, root, store)
    counts = [store.versions(t).agg(F.count_distinct("row_key").alias("visible_rows")).select(F.lit(t).alias("tbl"), "visible_rows")
              for t in store.tables()]
    return reduce(DataFrame.unionByName, counts)


def load_into_declared_tables(spark: SparkSession, root: str, store: CellStore | None = None) -> DataFrame:
    """Run all loads into tables with only the families they were declared with.

    A load that needs another family is rejected before it writes.
    """
    store = store or CellStore.fresh(spark)
    store.create_tables(read_table(spark, root, "family_decl"))
    results = run_loads(SPECS.values(), lambda s: stem_lines(spark, root, s), store)
    rows = [(r.table, r.status, ",".join(missing_families(store, spec(r.table))) or None, r.cells_written) for r in results]
    return spark.createDataFrame(rows, "tbl string, status string, missing_families string, cells_written bigint")


def quarantine_bad_lines(spark: SparkSession, root: str, store: CellStore | None = None) -> DataFrame:
    """Load the valid review lines; set malformed ones aside with a reason.

    Valid lines load as product_reviews loads lines (last valid line per key
    wins); bad lines are written to the store's quarantine folder, and the load's report
    counts both.  Returns the quarantined lines.
    """
    store = store or CellStore.fresh(spark)
    s = spec("product_reviews")
    store.create_table(s.name, s.families)
    lines = stem_lines(spark, root, s)
    parsed = parse_lines(lines, s)
    run = store.begin(s.name)
    path = f"{store.root}/quarantine/{s.name}/{run.number}"
    parsed.where(F.col(REASON).isNotNull()).select("shard", "line_no", "line", F.col(REASON).alias("reason")).write.parquet(path)
    store.write_part(run, cells_in_order(last_lines(lines, s, validate=False), s))
    store.finish(run)
    bad = spark.read.schema("shard int, line_no int, line string, reason string").parquet(path)
    n_lines, n_bad, n_cells = lines.count(), bad.count(), store.cells_in([run]).count()
    store.add_report(run, "loaded", n_lines, n_lines - n_bad - n_cells // len(s.cell_columns), n_cells, n_bad)
    return bad


def check_families(spark: SparkSession, root: str) -> DataFrame:
    """Cells each load would write into a family its original declaration lacks.

    Counts come from valid lines only (bad lines are skipped here).  A load
    with any such cell must not run.
    """
    declared = read_table(spark, root, "family_decl").select("tbl", "family").distinct()
    frames = []
    for name in LOAD_ORDER:
        s = spec(name)
        lines = read_stem_lines(spark, root, s.stem, s.shards)
        parsed = parse_lines(lines, s, keep=(s.key,) if s.key else ()).where(F.col(REASON).isNull())
        if s.position_keyed:
            rows = parsed.agg(F.count(F.lit(1)).alias("n_cells"))
        else:
            rows = parsed.agg(F.count_distinct(s.key).alias("n_cells"))
        cols = F.array(*[F.struct(F.lit(c.family).alias("family"), F.lit(c.name).alias("qualifier"))
                         for c in s.cell_columns])
        frames.append(rows.select(F.lit(s.name).alias("tbl"), F.inline(cols), "n_cells"))
    made = frames[0]
    for f in frames[1:]:
        made = made.unionByName(f)
    return made.where(F.col("n_cells") > 0).join(declared, ["tbl", "family"], "left_anti").select(
        "tbl", "family", "qualifier", "n_cells"
    )


def seed_from_prior(spark: SparkSession, root: str, store: CellStore, table: str) -> None:
    """Import the store's earlier cells of ``table`` at their newest versions."""
    store.write_cells(newest(prior_cells(spark, root).where(F.col("tbl") == table)), table, "prior")


def upsert_cells(spark: SparkSession, root: str, store: CellStore | None = None) -> DataFrame:
    """Merge a fresh item load into the store's existing item cells."""
    store = store or CellStore.fresh(spark)
    s = spec("item")
    seed_from_prior(spark, root, store, s.name)
    load_table(spark, root, s, store)
    return cells_of(store, s.name)


def diff_against_store(spark: SparkSession, root: str) -> DataFrame:
    """Which item cells a fresh load would add or change, and which it leaves alone."""
    s = spec("item")
    stored = newest(prior_cells(spark, root).where(F.col("tbl") == s.name)).select(
        "row_key", "family", "qualifier", F.col("value").alias("_old")
    )
    lines = read_stem_lines(spark, root, s.stem, s.shards)
    new = column_keyed_cells(lines, s).select("row_key", "family", "qualifier", F.col("value").alias("_new"))
    both = stored.join(new, ["row_key", "family", "qualifier"], "full_outer")
    change = (
        F.when(F.col("_old").isNull(), F.lit("added"))
        .when(F.col("_new").isNull(), F.lit("kept"))
        .when(F.col("_old") != F.col("_new"), F.lit("changed"))
    )
    return both.select("row_key", "family", "qualifier", change.alias("change")).where(
        F.col("change").isNotNull()
    )


def load_in_two_runs(spark: SparkSession, root: str, table: str, store: CellStore) -> DataFrame:
    """Load the lower half of a stem's shards, then the rest; returns the table's cells."""
    s = spec(table)
    store.create_table(s.name, s.families)
    lines = stem_lines(spark, root, s)
    shards = lines.select("shard").distinct()
    lower = shards.orderBy("shard").limit(math.ceil(shards.count() / 2)).agg(F.max("shard")).first()[0]
    if lower is not None:
        load_lines(lines.where(F.col("shard") <= lower), s, store)
        load_lines(lines.where(F.col("shard") > lower), s, store)
    return cells_of(store, s.name)


def incremental_load_store_sales(spark: SparkSession, root: str, store: CellStore | None = None) -> DataFrame:
    """store_sales in two runs (lower shards first), the second without truncation."""
    return load_in_two_runs(spark, root, "store_sales", store or CellStore.fresh(spark))


def reload_position_keyed_table(spark: SparkSession, root: str, store: CellStore | None = None) -> DataFrame:
    """inventory in two runs; run 2 numbers its lines from 0 again and overwrites."""
    return load_in_two_runs(spark, root, "inventory", store or CellStore.fresh(spark))
