"""Every table's load against a plain model of it, from line tables and from text files."""

import os

import pytest

from cellload.plans import jobs, loads
from cellload.sinks import CellStore
from cellload.sources.line_tables import EXTRA_TABLES, STEM_TABLES, read_stem_lines
from cellload.sources.text_shards import scan_shard
from cellload.tables import EXTRA_SPECS, SPECS, position_keyed

from tests.helpers import expected_cells, write_line_table

TABLES = {**SPECS, **EXTRA_SPECS}


@pytest.fixture(scope="module")
def small(spark, data_dir, tmp_path_factory):
    """Folder with up to 40 lines of every stem, and the lines by stem."""
    root, lines, tables = str(tmp_path_factory.mktemp("small")), {}, {}
    for s in TABLES.values():
        found = read_stem_lines(spark, f"{data_dir}/sf0.001", s.stem, s.shards).orderBy("shard", "line_no").limit(40).collect()
        lines[s.stem] = [tuple(r) for r in found]
        table, mixed = STEM_TABLES.get(s.stem) or (EXTRA_TABLES[s.stem], False)
        tables.setdefault((table, mixed), []).extend((s.stem, *r) if mixed else r for r in lines[s.stem])
    for (table, mixed), rows in tables.items():
        write_line_table(spark, root, table, rows, with_stem=mixed)
    return root, lines


def _cells(df):
    return {(r.row_key, r.family, r.qualifier, bytes(r.value)) for r in df.collect()}


@pytest.mark.parametrize("table", sorted(TABLES.keys() - {"product_reviews"}))
def test_load(spark, small, table):
    root, lines = small
    rows = getattr(loads, f"load_{table}")(spark, root)
    assert rows.count() == len(_cells(rows)) > 0
    assert _cells(rows) == expected_cells(TABLES[table], lines[TABLES[table].stem])


@pytest.mark.parametrize("table", ["store_returns", "web_sales"])
def test_load_by_position(spark, small, table):
    root, lines = small
    assert _cells(getattr(loads, f"load_{table}_by_position")(spark, root)) == expected_cells(position_keyed(table), lines[table])


def _write_text(root, stem, rows):
    os.makedirs(os.path.join(root, stem))
    for shard in {r[0] for r in rows} or {1}:
        with open(os.path.join(root, stem, f"{stem}_{shard:02d}.dat"), "w", newline="", encoding="utf-8") as out:
            out.writelines(line + "\n" for s, _, line in rows if s == shard)


def test_text_shards_load_like_line_tables(spark, small, tmp_root):
    lines = dict(small[1])
    # Made-up lines: a carriage return is data, shard 100 follows 99, and one table has a bad line.
    lines["reason"] = [(99, 1, "5|R5|late\rone"), (99, 2, "6|R6| "), (100, 1, '5|R5|"é"')]
    lines["income_band"] = [(1, 1, "1|0|10"), (1, 2, "")]
    for s in SPECS.values():
        if s.name not in ("warehouse", "date_dim"):
            _write_text(tmp_root, s.stem, lines[s.stem])
    _write_text(tmp_root, "date_dim", [(2, 1, "only shard 1 counts")])
    store = CellStore(spark, os.path.join(tmp_root, "store"))
    got = {}
    for r in jobs.load_text_shards(spark, tmp_root, store).collect():
        got.setdefault(r.tbl, set()).add((r.row_key, r.family, r.qualifier, bytes(r.value)))
    failed = {r.tbl for r in store.reports().where("status = 'failed'").collect()}
    assert failed - {"product_reviews"} == {"warehouse", "date_dim", "income_band"}
    assert got.keys() == SPECS.keys() - failed
    for table, cells in got.items():
        assert cells == expected_cells(SPECS[table], lines[SPECS[table].stem]), table


def test_a_text_file_of_any_name_can_be_read(spark, tmp_path):
    (tmp_path / "export 7.txt").write_text("a|b\n\nc\r|d\n", newline="")
    assert [tuple(r) for r in scan_shard(spark, str(tmp_path / "export 7.txt"), 3).orderBy("line_no").collect()] == [
        (3, 1, "a|b"), (3, 2, ""), (3, 3, "c\r|d")]


def test_strict_loads_invent_no_number(spark, small):
    root, lines = small
    report = {r.tbl: r for r in jobs.strict_load_all_tables(spark, root).collect()}
    for s in SPECS.values():
        if s.name != "product_reviews":
            whole = [i for i, c in enumerate(s.columns) if c.type in ("BIGINT", "INT")]
            bad = sum(any(line.split("|")[i] == "" for i in whole) for *_, line in lines[s.stem])
            r = report[s.name]
            assert (r.status, r.bad_lines) == ("failed" if bad else "loaded", bad), s.name
            assert r.cells_written == (None if bad else len(expected_cells(s, lines[s.stem])))
    assert {r.status for r in report.values()} == {"loaded", "failed"}
