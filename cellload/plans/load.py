"""Loading one stem into one cell table.

Column-keyed tables (the row key is a column):

    scan -> split, type, validate -> key -> last line per key -> type the
    winners -> cells -> write

Validation is a filter that raises on a bad line, placed before the
last-write aggregation.  That aggregation's shuffle is a barrier: every line
is validated before the first output task starts, so one bad line fails the
load and nothing is written.  The aggregation keeps, per key, the raw line
with the largest file position; it runs partially in every map task, so a
key shared by millions of lines (a hot sale date) shrinks to one line per
task before it is shuffled.

Position-keyed tables:

    scan -> per (shard, block) counts and bad-line count -> fail or
    offsets -> line position -> cells -> write

The first pass validates every line and counts lines per block of line
numbers; the second numbers the lines and writes.  Both passes are plain
scans; lines are not shuffled unless line numbers have gaps.

A load may be written in parts.  The keyed lines are then kept first, and each
part is recorded once it is whole, so a restart goes on where the load stopped.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import binary_key
from ..operators.encode import CELL_COLUMNS, to_cells
from ..operators.keys import attach_ordinal, block_stats, shard_offsets
from ..operators.merge import collapse_last_write
from ..operators.parse import BAD_COLUMN, POS, REASON, fail_on_bad_lines, parse_lines, type_lines
from ..sinks.cell_store import CellStore
from ..sources.line_tables import read_stem_lines
from ..spec import TableSpec

BAD_LINE_MARK = "bad line in "


class LoadError(RuntimeError):
    """A load found a bad line and wrote nothing."""


@dataclass
class LoadResult:
    table: str
    status: str
    lines_read: int | None = None
    rows_overwritten: int | None = None
    cells_written: int | None = None
    error: str | None = None
    store: CellStore | None = field(default=None, repr=False)


def stem_lines(spark: SparkSession, root: str, spec: TableSpec) -> DataFrame:
    return read_stem_lines(spark, root, spec.stem, spec.shards)


def last_lines(lines: DataFrame, spec: TableSpec, validate: bool = True) -> DataFrame:
    """``row_key, line``: the last line of each key of a column-keyed table (lazy).

    Raises at run time on a bad line; with ``validate=False`` bad lines are left out.
    """
    parsed = parse_lines(lines, spec, keep=(spec.key,))
    checked = fail_on_bad_lines(parsed, spec.name) if validate else parsed.where(F.col(REASON).isNull())
    keyed = checked.select(binary_key(F.col(spec.key)).alias("row_key"), "line", POS)
    return collapse_last_write(keyed, "row_key", POS, ("line",)).select("row_key", "line")


def cells_of_lines(keyed: DataFrame, spec: TableSpec) -> DataFrame:
    """Cells of valid lines with their row keys."""
    return to_cells(type_lines(keyed, spec, extra=("row_key",)), spec)


def cells_in_order(keyed: DataFrame, spec: TableSpec) -> DataFrame:
    """As :func:`cells_of_lines`, sorted by key within each partition.

    The lines are sorted before they become cells, which are many times as many.
    """
    return cells_of_lines(keyed.sortWithinPartitions("row_key"), spec)


def column_keyed_cells(lines: DataFrame, spec: TableSpec, validate: bool = True) -> DataFrame:
    """Cells of a column-keyed load (lazy); see :func:`last_lines`."""
    return cells_of_lines(last_lines(lines, spec, validate), spec)


@contextmanager
def numbered_lines(lines: DataFrame, spec: TableSpec) -> Iterator[DataFrame]:
    """``row_key, line`` of a position-keyed table, after all lines were checked.

    Raises LoadError on a bad line.  The small frames that number the lines stay cached meanwhile.
    """
    parsed = parse_lines(lines, spec)
    stats = block_stats(parsed, (F.count_if(F.col(REASON).isNotNull()).alias("_bad"),)).cache()
    offsets = None
    try:
        bad = stats.agg(F.sum("_bad")).first()[0]
        if bad:
            first = parsed.where(F.col(REASON).isNotNull()).orderBy(POS).select("shard", "line_no", REASON, BAD_COLUMN).first()
            where = f" in {first[BAD_COLUMN]}" if first[BAD_COLUMN] else ""
            raise LoadError(f"{BAD_LINE_MARK}{spec.name}: shard {first['shard']} line {first['line_no']}: "
                            f"{first[REASON]}{where} ({bad} bad lines)")
        offsets = shard_offsets(stats)
        numbered = attach_ordinal(lines.select("shard", "line_no", "line"), stats, offsets)
        yield numbered.select(binary_key(F.col("_ordinal")).alias("row_key"), "line")
    finally:
        stats.unpersist()
        if offsets is not None:
            offsets.unpersist()


@contextmanager
def keyed_lines(lines: DataFrame, spec: TableSpec) -> Iterator[DataFrame]:
    """``row_key, line`` for every row that the load makes."""
    if spec.position_keyed:
        with numbered_lines(lines, spec) as numbered:
            yield numbered
    else:
        yield last_lines(lines, spec)


def _bad_line_message(exc: BaseException) -> str | None:
    text = str(exc)
    i = text.find(BAD_LINE_MARK)
    if i < 0:
        return None
    return text[i:].splitlines()[0]


def missing_families(store: CellStore, spec: TableSpec) -> list[str]:
    """Families the load writes that the store's table wasn't created with, sorted."""
    return sorted(set(spec.families) - set(store.families(spec.name)))


def load_lines(lines: DataFrame, spec: TableSpec, store: CellStore, load: str | None = None,
               raise_on_bad: bool = True, parts: int = 1) -> LoadResult:
    """Load a lines frame (``shard, line_no, line``) into ``store`` and report the outcome there.

    ``load`` names the load.  Starting an unfinished load again under its name
    goes on with it: with more than one of ``parts``, lines already checked and parts already
    written are kept.
    """
    run = store.begin(spec.name, load)
    try:
        missing = missing_families(store, spec)
        if missing:
            raise LoadError(f"{spec.name} has no column family {', '.join(missing)}")
        if parts == 1 and run.staged is None:
            with keyed_lines(lines, spec) as keyed:
                store.write_part(run, cells_in_order(keyed, spec))
        else:
            if run.staged is None:
                with keyed_lines(lines, spec) as keyed:
                    store.stage(run, keyed, parts)
            path, parts = run.staged
            staged = store.spark.read.schema("row_key string, line string, part int").parquet(path)
            for part in set(range(parts)) - set(run.parts):
                store.write_part(run, cells_in_order(staged.where(F.col("part") == part), spec), part)
        store.finish(run)
        # Counted in what was written, as tasks that ran twice would count twice.
        n_lines, n_cells = lines.count(), store.cells_in([run]).count()
        result = LoadResult(spec.name, "loaded", n_lines, n_lines - n_cells // len(spec.cell_columns), n_cells, store=store)
    except Exception as e:
        message = str(e) if isinstance(e, LoadError) else _bad_line_message(e)
        if message is None:
            raise
        result = LoadResult(spec.name, "failed", lines.count(), error=message, store=store)
    store.add_report(run, result.status, result.lines_read, result.rows_overwritten, result.cells_written)
    if result.status == "failed" and raise_on_bad:
        raise LoadError(result.error)
    return result


def load_table(spark: SparkSession, root: str, spec: TableSpec, store: CellStore,
               load: str | None = None, raise_on_bad: bool = True, parts: int = 1) -> LoadResult:
    """Load ``spec``'s stem from the line tables under ``root``, creating its table if it's missing."""
    store.create_table(spec.name, spec.families)
    return load_lines(stem_lines(spark, root, spec), spec, store, load, raise_on_bad, parts)


def cells_of(store: CellStore, table: str) -> DataFrame:
    """Visible cells of a table: ``row_key, family, qualifier, value``."""
    return store.visible(table).select(*CELL_COLUMNS)
