"""What readers of the store see while loads begin, stop, start again and finish."""

import pytest

from cellload.plans.load import LoadError, load_lines
from cellload.sinks import CellStore, cell_store
from cellload.sinks.puts import put_rows, wide_rows
from cellload.tables import spec

from tests.helpers import expected_cells


def _cells(spark, *rows):
    return spark.createDataFrame([(k, "str", "q", bytearray(v)) for k, v in rows],
                                 "row_key string, family string, qualifier string, value binary")


def _seen(store, table="t"):
    return {r.row_key: bytes(r.value) for r in store.visible(table).collect()}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_the_newest_load_wins_cell_by_cell(spark, tmp_root):
    store = CellStore(spark, tmp_root)
    assert store.visible("t").count() == 0
    store.write_cells(_cells(spark, ("a", b"1"), ("b", b"1"), ("c", b"1")), "t")
    store.write_cells(_cells(spark, ("b", b"2"), ("c", b"2")), "t")
    store.write_cells(_cells(spark, ("c", b""), ("d", b"3")), "t")
    assert _seen(store) == {"a": b"1", "b": b"2", "c": b"", "d": b"3"}
    assert store.versions("t").count() == 7


def test_a_table_of_one_load_is_read_without_a_shuffle(spark, tmp_root):
    store = CellStore(spark, tmp_root)
    store.write_cells(_cells(spark, ("a", b"1")), "t")
    assert "Exchange" not in _plan(store.visible("t"))
    store.write_cells(_cells(spark, ("a", b"2")), "t")
    assert "Exchange hashpartitioning" not in _plan(store.visible("t"))


def test_many_newer_cells_are_not_sent_to_every_task(spark, tmp_root, monkeypatch):
    monkeypatch.setattr(cell_store, "FEW_CELLS", 1)
    store = CellStore(spark, tmp_root)
    store.write_cells(_cells(spark, ("a", b"1"), ("b", b"1"), ("c", b"1")), "t")
    store.write_cells(_cells(spark, ("b", b"2"), ("c", b"2")), "t")
    assert "Broadcast" not in _plan(store.visible("t"))
    assert _seen(store) == {"a": b"1", "b": b"2", "c": b"2"}


def test_loads_rank_by_when_they_began_and_show_once_whole(spark, tmp_root):
    store = CellStore(spark, tmp_root)
    first, second = store.begin("t"), store.begin("t")
    store.write_part(second, _cells(spark, ("a", b"second")))
    assert _seen(store) == {}
    store.finish(second)
    store.write_part(first, _cells(spark, ("a", b"first"), ("b", b"first")))
    store.finish(first)
    assert _seen(store) == {"a": b"second", "b": b"first"}


def test_a_name_used_again_replaces_the_earlier_load(spark, tmp_root):
    store = CellStore(spark, tmp_root)
    store.write_cells(_cells(spark, ("a", b"1"), ("b", b"1")), "t", "nightly.1")
    store.write_cells(_cells(spark, ("a", b"2")), "t", "nightly.1")
    assert _seen(store) == {"a": b"2"}


def test_existing_tables_keep_their_families(spark, tmp_root):
    store = CellStore(spark, tmp_root)
    store.create_table("t", ["str"])
    declared = spark.createDataFrame([("t", "int"), ("u", "Int"), ("u", "Int"), ("u", "str")], "tbl string, family string")
    assert {tuple(r) for r in store.create_tables(declared).collect()} == {("t", "str"), ("u", "Int"), ("u", "str")}


class Interrupted(Exception):
    pass


@pytest.mark.parametrize("table", ["web_clickstreams", "inventory"])
def test_a_restart_writes_only_missing_parts(spark, tmp_root, table):
    s = spec(table)
    rows = [(1, i, "|".join(str(i * 7 % 13 + f) for f in range(s.n_fields))) for i in range(1, 60)]
    lines = spark.createDataFrame(rows, "shard int, line_no int, line string")
    written = []

    class Fragile(CellStore):
        def write_part(self, load, cells, part=0):
            if len(written) == 2:
                written.append("stopped")
                raise Interrupted
            super().write_part(load, cells, part)
            written.append(part)

    store = Fragile(spark, tmp_root)
    store.create_table(table, s.families)
    with pytest.raises(Interrupted):
        load_lines(lines, s, store, load="nightly", parts=5)
    assert store.visible(table).count() == 0
    # The lines are gone by now, so what was checked before must be enough.
    load_lines(lines.where("false"), s, store, load="nightly", parts=3)
    assert sorted(written[:2] + written[3:]) == list(range(5))
    got = {(r.row_key, r.family, r.qualifier, bytes(r.value)) for r in store.visible(table).collect()}
    assert got == expected_cells(s, rows)


def test_a_bad_line_stops_a_load_in_parts_before_it_writes(spark, tmp_root):
    store = CellStore(spark, tmp_root)
    store.create_table("reason", ["str"])
    lines = spark.createDataFrame([(1, 1, "1|R|x"), (1, 2, "x|R|y")], "shard int, line_no int, line string")
    with pytest.raises(LoadError, match="bad_number in r_reason_sk"):
        load_lines(lines, spec("reason"), store, parts=3)
    assert store.visible("reason").count() == 0 and store.loads("reason")[0].parts == {}


def test_a_late_put_cannot_hide_a_newer_load(spark, tmp_path):
    class Client:
        """Stand-in for a store that keeps each cell's highest version, as files."""

        def put_batch(self, table, rows, version):
            for key, cells in rows:
                for column, value in cells.items():
                    (tmp_path / f"{key}-{column}-{version:06d}").write_bytes(bytes(value))

        def close(self):
            pass

    old, new = wide_rows(_cells(spark, ("a", b"old"), ("b", b"old"))), wide_rows(_cells(spark, ("a", b"new")))
    put_rows(old, Client, "t", version=1)
    put_rows(new, Client, "t", version=2)
    put_rows(old, Client, "t", version=1)  # a task of the first load runs again
    newest = {p.name.rsplit("-", 1)[0]: p.read_bytes() for p in sorted(tmp_path.iterdir())}
    assert newest == {"a-str:q": b"new", "b-str:q": b"old"}


@pytest.mark.parametrize("table", ["web_sales", "inventory"])
def test_lines_are_sorted_before_they_become_cells(spark, tmp_root, table):
    s = spec(table)
    rows = [(1, i, "|".join(str(i * 7 % 61 + f) for f in range(s.n_fields))) for i in range(1, 60)]
    given = []

    class Watched(CellStore):
        def write_part(self, load, cells, part=0):
            given.append([[(r.row_key, r.family, r.qualifier) for r in p] for p in cells.rdd.glom().collect()])
            super().write_part(load, cells, part)

    store = Watched(spark, tmp_root)
    store.create_table(table, s.families)
    load_lines(spark.createDataFrame(rows, "shard int, line_no int, line string"), s, store)
    assert given and all(p == sorted(p) for p in given[0])
    assert {(r.row_key, r.family, r.qualifier, bytes(r.value)) for r in store.visible(table).collect()} == expected_cells(s, rows)
