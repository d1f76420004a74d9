"""A wide-column cell store kept as Parquet on a shared filesystem.

Layout under the store root::

    families/<table>                     the families a table was created with, a line each
    log/<table>/<number>.load            a load has begun; whoever creates the file owns the number
    log/<table>/<number>.name.<name>     the load's name
    log/<table>/<number>.staged.<n>.<try>  its rows are checked and lie in ``staged``, dealt into n parts
    log/<table>/<number>.part.<k>.<try>  part k is whole, in the folder of that try
    log/<table>/<number>.done            the load is whole: from now on readers see it
    tables/<table>/load=<number>/try=<k>-<try>/part-*.parquet
    staged/<table>/<number>-<try>/part=<k>/part-*.parquet
    reports/<table>.<number>.<try>       the load's outcome, as JSON

Loads are numbered 1, 2, 3, ... per table as they begin, and each holds a cell
(``row_key, family, qualifier``) at most once.  Readers see every cell's value from the highest-numbered
finished load that has it, so neither clocks nor the order in which
loads finish matter.  Nothing is ever changed or removed: a load that stopped leaves files no reader looks
at, and starting it again under its name goes on with its missing parts.
Finishing another load under a name used before replaces the earlier one.

Files are sorted by row key, so a key range reads few row groups.
"""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.merge import CELL_KEY
from .small_files import SmallFiles

CELLS = "row_key string, family string, qualifier string, value binary"
REPORT = "tbl string, load string, status string, lines_read long, rows_overwritten long, cells_written long, lines_quarantined long"

#: Cells of later loads whose keys are sent to every task that reads the first load; more are joined by a shuffle.
FEW_CELLS = 100_000

_NAME = re.compile(r"^[A-Za-z0-9_.-]+$")


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"invalid table or load name: {name!r}")
    return name


def default_base(spark: SparkSession) -> str:
    """Where stores go when the caller names no root: the session's warehouse."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


@dataclass
class Load:
    """One load of a table.

    ``parts`` maps each finished part to its folder; ``staged`` is the folder of
    its checked rows and the number of parts they are dealt into.
    """

    table: str
    number: int
    name: str = ""
    parts: dict[int, str] = field(default_factory=dict)
    staged: tuple[str, int] | None = None
    done: bool = False


class CellStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = SmallFiles(spark)

    @classmethod
    def fresh(cls, spark: SparkSession, base: str | None = None) -> CellStore:
        """A new, empty store under ``base`` (default: the warehouse)."""
        return cls(spark, f"{(base or default_base(spark)).rstrip('/')}/cellstore-{uuid.uuid4().hex}")

    # -- declarations ----------------------------------------------------------
    def create_table(self, table: str, families: list[str] | tuple[str, ...]) -> None:
        """Create a table with its column families; one that exists is left as it is."""
        self.files.create(f"{self.root}/families/{_check_name(table)}", "\n".join(sorted(set(families))))

    def create_tables(self, declared: DataFrame) -> DataFrame:
        """Create the missing ones of the tables in ``tbl, family`` rows; returns all declarations."""
        for row in declared.groupBy("tbl").agg(F.collect_set("family").alias("families")).collect():  # one row a table
            self.create_table(row.tbl, row.families)
        return self.declared()

    def families(self, table: str) -> list[str]:
        """Families that a table was created with, none if it doesn't exist."""
        return self.files.read(f"{self.root}/families/{table}").split() if table in self.tables() else []

    def tables(self) -> list[str]:
        return self.files.names(f"{self.root}/families")

    def declared(self) -> DataFrame:
        """Declared ``(tbl, family)`` pairs, each once."""
        return self.spark.createDataFrame([(t, f) for t in self.tables() for f in self.families(t)], "tbl string, family string")

    # -- loads -----------------------------------------------------------------
    def loads(self, table: str) -> list[Load]:
        """All loads that ever began, by number."""
        found: dict[int, Load] = {}
        for entry in self.files.names(f"{self.root}/log/{_check_name(table)}"):
            number, kind, *rest = entry.split(".", 2)
            load = found.setdefault(int(number), Load(table, int(number)))
            if kind == "name":
                load.name = rest[0]
            elif kind == "part":
                part, attempt = rest[0].split(".")
                load.parts.setdefault(int(part), f"load={load.number}/try={part}-{attempt}")
            elif kind == "staged":
                n, attempt = rest[0].split(".")
                load.staged = f"{self.root}/staged/{table}/{load.number}-{attempt}", int(n)
            elif kind == "done":
                load.done = True
        return [found[n] for n in sorted(found)]

    def _log(self, load: Load, entry: str) -> bool:
        return self.files.create(f"{self.root}/log/{load.table}/{load.number:012d}.{entry}")

    def begin(self, table: str, name: str | None = None) -> Load:
        """Begin a load, or go on with the unfinished one of that name."""
        name = _check_name(name or f"{table}-{uuid.uuid4().hex[:12]}")
        loads = self.loads(table)
        for load in loads:
            if load.name == name and not load.done:
                return load
        load = Load(table, loads[-1].number + 1 if loads else 1, name)
        while not self._log(load, "load"):  # another load took the number
            load.number += 1
        self._log(load, f"name.{name}")
        return load

    def stage(self, load: Load, rows: DataFrame, parts: int) -> None:
        """Keep checked rows (with ``row_key``), dealt into parts by key, so that a restart needn't make them again."""
        attempt = uuid.uuid4().hex[:12]
        load.staged = f"{self.root}/staged/{load.table}/{load.number}-{attempt}", parts
        rows.withColumn("part", F.pmod(F.hash("row_key"), F.lit(parts))).write.partitionBy("part").parquet(load.staged[0])
        self._log(load, f"staged.{parts}.{attempt}")

    def write_part(self, load: Load, cells: DataFrame, part: int = 0) -> None:
        """Write one part of a load's cells, in the order in which they come; no cell may come twice in a load.

        Partitions sorted by row key make key ranges quick to read.
        """
        attempt = uuid.uuid4().hex[:12]
        folder = f"load={load.number}/try={part}-{attempt}"
        cells.select(*CELL_KEY, "value").write.parquet(f"{self.root}/tables/{load.table}/{folder}")
        self._log(load, f"part.{part}.{attempt}")
        load.parts[part] = folder

    def finish(self, load: Load) -> None:
        """Show the load to readers."""
        self._log(load, "done")
        load.done = True

    def write_cells(self, cells: DataFrame, table: str, name: str | None = None, in_order: bool = False) -> Load:
        """Write and finish a load of one part.  Cells are sorted unless their partitions are ``in_order`` of row keys."""
        load = self.begin(table, name)
        self.write_part(load, cells if in_order else cells.sortWithinPartitions(*CELL_KEY))
        self.finish(load)
        return load

    def cells_in(self, loads: list[Load]) -> DataFrame:
        """The cells of some loads of one table, with their number as ``load``."""
        paths = [f"{self.root}/tables/{x.table}/{folder}" for x in loads for folder in x.parts.values()]
        if not paths:
            return self.spark.createDataFrame([], f"{CELLS}, load long")
        table = f"{self.root}/tables/{loads[0].table}"
        return self.spark.read.schema(f"{CELLS}, load long, try string").option("basePath", table).parquet(*paths).drop("try")

    def finished(self, table: str) -> list[Load]:
        """Finished loads by number, without those replaced under their name."""
        return sorted({x.name: x for x in self.loads(table) if x.done}.values(), key=lambda x: x.number)

    def versions(self, table: str) -> DataFrame:
        """Every version that readers may see: ``row_key, family, qualifier, value, load``."""
        return self.cells_in(self.finished(table))

    def visible(self, table: str) -> DataFrame:
        """Per cell, the value from the newest load that has it.

        A table of one load is read as it is.  Otherwise only the later loads are
        grouped; the first, usually by far the largest, just leaves out their
        cells, without being shuffled where they are few.
        """
        first, *later = self.finished(table) or [None]
        if first is None:
            return self.spark.createDataFrame([], CELLS)
        base = self.cells_in([first]).select(*CELL_KEY, "value")
        if not later:
            return base
        newer = self.cells_in(later).select(*CELL_KEY, "value", "load")
        if len(later) > 1:
            newer = newer.groupBy(*CELL_KEY).agg(F.max_by("value", "load").alias("value"))
        newer = newer.select(*CELL_KEY, "value")
        # Chosen by number: cells are packed so well in files that the files' size says little of the room they take in memory.
        few = self.cells_in(later).count() <= FEW_CELLS
        keys = newer.select(*CELL_KEY).hint("broadcast" if few else "merge")
        return base.join(keys, list(CELL_KEY), "left_anti").unionByName(newer)

    # -- reports ---------------------------------------------------------------
    def add_report(self, load: Load, status: str, lines_read: int | None, rows_overwritten: int | None,
                   cells_written: int | None, lines_quarantined: int | None = 0) -> None:
        """Keep a load's outcome; null counts are unknown."""
        names = [c.split()[0] for c in REPORT.split(", ")]
        row = (load.table, load.name, status, lines_read, rows_overwritten, cells_written, lines_quarantined)
        self.files.create(f"{self.root}/reports/{load.table}.{load.number:012d}.{uuid.uuid4().hex[:12]}", json.dumps(dict(zip(names, row, strict=True))))

    def reports(self) -> DataFrame:
        """One row for each load with a known outcome."""
        if not self.files.names(f"{self.root}/reports"):
            return self.spark.createDataFrame([], REPORT)
        return self.spark.read.schema(REPORT).json(f"{self.root}/reports")
