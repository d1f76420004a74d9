"""Table specifications: one immutable description per target table.

A spec names the target table, the source stem, the ordered input columns
with their types and NOT NULL flags, and how the row key is made.  Parsing,
validation, column families and cell encoding are all derived from it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Input type names as written in the schemas, mapped to the family (and the
# cell type) a column of that type is stored under.
FAMILY_OF_TYPE = {
    "BIGINT": "long",
    "INT": "int",
    "DOUBLE": "double",
    "FLOAT": "float",
    "STRING": "str",
    "DATE": "date",
}

NUMERIC_TYPES = ("BIGINT", "INT", "DOUBLE", "FLOAT")


@dataclass(frozen=True)
class Column:
    name: str
    type: str  # one of FAMILY_OF_TYPE's keys
    nullable: bool = True

    @property
    def family(self) -> str:
        return FAMILY_OF_TYPE[self.type]

    @property
    def numeric(self) -> bool:
        return self.type in NUMERIC_TYPES


def parse_columns(ddl: str) -> tuple[Column, ...]:
    """Turn ``"a BIGINT NOT NULL, b STRING"`` into Columns, in order."""
    cols = []
    for part in ddl.split(","):
        words = part.split()
        if not words:
            continue
        name, typ = words[0], words[1].upper()
        if typ not in FAMILY_OF_TYPE:
            raise ValueError(f"unsupported column type {typ!r} for {name}")
        not_null = [w.upper() for w in words[2:]] == ["NOT", "NULL"]
        if words[2:] and not not_null:
            raise ValueError(f"cannot read column definition {part.strip()!r}")
        cols.append(Column(name, typ, not not_null))
    return tuple(cols)


@dataclass(frozen=True)
class TableSpec:
    """How one stem of pipe-delimited lines becomes one wide-column table.

    name        target table
    stem        file stem of the shards (``imp`` for item_marketprices)
    columns     the input fields, in file order
    key         column whose value is the row key, or None to key rows by
                their 0-based position in file order
    keep_key_cell
                also store the key column as a cell (column keys only;
                position-keyed tables always store every column)
    keep_null   numeric columns whose empty field stays null (stored as an
                empty cell) instead of being filled with 0
    null_text   per-column text stored for a null value instead of no bytes
    shards      shard numbers to read, or None for every shard of the stem
    strict      an empty integer field makes its line bad, also in keep_null
                columns, so that no key or count is invented
    """

    name: str
    stem: str
    columns: tuple[Column, ...]
    key: str | None = None
    keep_key_cell: bool = False
    keep_null: frozenset[str] = field(default_factory=frozenset)
    null_text: tuple[tuple[str, str], ...] = ()
    shards: tuple[int, ...] | None = None
    strict: bool = False

    def __post_init__(self):
        names = [c.name for c in self.columns]
        if len(set(names)) != len(names):
            raise ValueError(f"{self.name}: repeated column names")
        if self.key is not None and self.key not in names:
            raise ValueError(f"{self.name}: key {self.key} is not a column")
        for c in self.keep_null:
            if c not in names:
                raise ValueError(f"{self.name}: keep_null column {c} is unknown")

    @property
    def n_fields(self) -> int:
        return len(self.columns)

    @property
    def position_keyed(self) -> bool:
        return self.key is None

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def cell_columns(self) -> tuple[Column, ...]:
        """Columns stored as cells, in input order."""
        if self.key is None or self.keep_key_cell:
            return self.columns
        return tuple(c for c in self.columns if c.name != self.key)

    @property
    def families(self) -> tuple[str, ...]:
        """Families this table's load writes, sorted."""
        return tuple(sorted({c.family for c in self.cell_columns}))

    def null_text_of(self, name: str) -> str | None:
        return dict(self.null_text).get(name)
