"""Splitting, typing and validating lines.

A line splits on every ``|`` (empty leading and trailing fields kept, quotes
are data).  Field i is typed by the spec's column i:

* integers (BIGINT, INT): empty -> 0 (or NULL for keep-null columns),
  otherwise the integer; text that does not parse or overflows is bad, and so is
  empty text where the spec is strict;
* DOUBLE: empty -> 0.0, otherwise the number; FLOAT is parsed as a double
  and then narrowed, so it rounds exactly like a double-to-single cast;
* STRING: empty -> NULL, anything else is kept as is (whitespace included);
  an empty NOT NULL string is bad;
* DATE: empty -> NULL, otherwise a real ``yyyy-MM-dd`` date, else bad.

Bad lines carry a reason, checked in this order: ``field_count``,
``bad_number``, ``bad_date``, ``required_empty``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..spec import Column as Col
from ..spec import TableSpec

FIELDS = "_fields"
REASON = "_reason"
BAD_COLUMN = "_bad_column"
POS = "_pos"


def split_fields(line: Column, sep: str = "|") -> Column:
    """All fields of a line; ``limit=-1`` keeps trailing empty fields."""
    return F.split(line, "\\" + sep if not sep.isalnum() else sep, -1)


def file_position(shard: Column, line_no: Column) -> Column:
    """One long that sorts like (shard, line_no)."""
    return shard.cast("long") * F.lit(1 << 32) + (line_no.cast("long") + F.lit(1 << 31))


def raw_field(fields: Column, i: int) -> Column:
    return F.get(fields, i)


# The rules for fields are SQL text: a wide table has hundreds of these
# expressions, and text is parsed in one call where column objects take a call for
# every operator.

def _raw(i: int) -> str:
    return f"get({FIELDS}, {i})"


def _parsed(i: int, col: Col) -> str:
    """The number or date that a field holds, NULL if it holds none."""
    if col.type == "DATE":
        return f"try_to_date({_raw(i)}, 'yyyy-MM-dd')"
    if col.type == "FLOAT":
        return f"CAST(try_cast({_raw(i)} AS DOUBLE) AS FLOAT)"
    return f"try_cast({_raw(i)} AS {col.type})"


def typed_value(i: int, spec: TableSpec) -> str:
    """Field i after the load's conversions (no validation), named after its column."""
    col = spec.columns[i]
    if col.type == "STRING":
        value = f"nullif({_raw(i)}, '')"
    else:
        empty = f"CAST(0 AS {col.type})" if col.numeric and col.name not in spec.keep_null else "NULL"
        value = f"CASE WHEN {_raw(i)} = '' THEN {empty} ELSE {_parsed(i, col)} END"
    return f"{value} AS `{col.name}`"


def field_problem(i: int, spec: TableSpec) -> tuple[str, str] | None:
    """(reason, condition) under which field i makes its line bad."""
    col = spec.columns[i]
    if spec.strict and col.type in ("BIGINT", "INT"):
        return "bad_number", f"{_parsed(i, col)} IS NULL"
    if col.type != "STRING":
        return "bad_number" if col.numeric else "bad_date", f"{_raw(i)} <> '' AND {_parsed(i, col)} IS NULL"
    return None if col.nullable else ("required_empty", f"{_raw(i)} = ''")


def problem_flags(spec: TableSpec) -> dict[str, tuple[str, str, str]]:
    """Per checked column: flag name -> (reason, column name, condition)."""
    found = {i: field_problem(i, spec) for i in range(spec.n_fields)}
    return {f"_p{i}": (p[0], spec.columns[i].name, p[1]) for i, p in found.items() if p}


def problems(spec: TableSpec) -> tuple[str, str]:
    """(reason, first bad column) from the flag columns and ``_nf``; NULL when good."""
    reason, column = f"WHEN _nf <> {spec.n_fields} THEN 'field_count'", f"WHEN _nf <> {spec.n_fields} THEN NULL"
    flags = problem_flags(spec)
    for r in ("bad_number", "bad_date", "required_empty"):
        names = {k: c for k, (kind, c, _) in flags.items() if kind == r}
        if names:
            reason += f" WHEN {' OR '.join(names)} THEN '{r}'"
            column += "".join(f" WHEN {k} THEN '{c}'" for k, c in names.items())
    return f"CASE {reason} END", f"CASE {column} END"


def parse_lines(lines: DataFrame, spec: TableSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines → ``shard, line_no, line, _pos, _reason, _bad_column`` + ``keep``.

    ``keep`` lists spec columns to type as well (for example the key).  The
    checks run in narrow steps: split once, one boolean per checked field,
    then the reason, so no field is parsed twice.
    """
    staged = lines.select("shard", "line_no", "line", split_fields(F.col("line")).alias(FIELDS))
    flagged = staged.selectExpr(
        "shard", "line_no", "line", f"size({FIELDS}) AS _nf",
        *[f"{condition} AS {k}" for k, (_, _, condition) in problem_flags(spec).items()],
        *[typed_value(spec.columns.index(spec.column(c)), spec) for c in keep],
    )
    reason, column = map(F.expr, problems(spec))
    # Tying the reason to the task id (always >= 0) makes it non-deterministic,
    # which keeps the optimiser from pushing filters on it below this step;
    # pushed down, a filter would split the line once per checked field.
    reason = F.when(F.spark_partition_id() >= 0, reason)
    return flagged.select(
        "shard",
        "line_no",
        "line",
        file_position(F.col("shard"), F.col("line_no")).alias(POS),
        reason.alias(REASON),
        column.alias(BAD_COLUMN),
        *keep,
    )


def type_lines(lines: DataFrame, spec: TableSpec, extra: tuple[str, ...] = ()) -> DataFrame:
    """Good lines → one typed column per spec column, plus ``extra`` columns."""
    staged = lines.select(*extra, split_fields(F.col("line")).alias(FIELDS))
    return staged.selectExpr(*extra, *[typed_value(i, spec) for i in range(spec.n_fields)])


def fail_on_bad_lines(parsed: DataFrame, table: str) -> DataFrame:
    """Raise on the first bad line a task meets.

    The check sits in a filter, which the optimiser keeps; placed before a
    shuffle, it finishes for every line before anything downstream runs.
    """
    message = F.concat(
        F.lit(f"bad line in {table}: shard "),
        F.col("shard").cast("string"),
        F.lit(" line "),
        F.col("line_no").cast("string"),
        F.lit(": "),
        F.col(REASON),
        F.coalesce(F.concat(F.lit(" in "), F.col(BAD_COLUMN)), F.lit("")),
    )
    return parsed.where(F.assert_true(F.col(REASON).isNull(), message).isNull())


def strict_problem(fields: Column, n_fields: int) -> Column:
    """Strict integer mode: every field an optional '-' and digits fitting a long."""
    checks_empty = None
    checks_int = None
    for i in range(n_fields):
        raw = raw_field(fields, i)
        e = raw == ""
        bad = ~raw.rlike(r"^-?[0-9]+$") | raw.try_cast("long").isNull()
        checks_empty = e if checks_empty is None else (checks_empty | e)
        checks_int = bad if checks_int is None else (checks_int | bad)
    return (
        F.when(F.size(fields) != n_fields, F.lit("field_count"))
        .when(checks_empty, F.lit("empty"))
        .when(checks_int, F.lit("not_integer"))
    )
