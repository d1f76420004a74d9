"""Column expressions that turn typed values into cell bytes and back.

Cells hold little-endian two's complement integers (4 or 8 bytes), IEEE 754
floats (4 or 8 bytes, little-endian), UTF-8 text and ISO dates.  Everything
here is a built-in Spark expression, so encoding stays inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _be_hex(value: Column, n_bytes: int) -> Column:
    """Big-endian hex digits of a little-endian byte string of ``n_bytes``."""
    h = F.hex(value)
    return F.concat(*[F.substring(h, 2 * (n_bytes - 1 - i) + 1, 2) for i in range(n_bytes)])


def decode_long(value: Column) -> Column:
    """8-byte little-endian two's complement → bigint; other lengths → NULL."""
    return F.when(
        F.length(value) == 8, F.conv(_be_hex(value, 8), 16, -10).cast("long")
    )


def _unsigned32(value: Column) -> Column:
    return F.conv(_be_hex(value, 4), 16, 10).cast("long")


def decode_int(value: Column) -> Column:
    """4-byte little-endian two's complement → int; other lengths → NULL."""
    u = _unsigned32(value)
    return F.when(
        F.length(value) == 4,
        F.when(u >= 2**31, u - F.lit(2**32)).otherwise(u).cast("int"),
    )


def decode_float(value: Column) -> Column:
    """4-byte little-endian IEEE 754 → float (NaN and infinities kept)."""
    u = _unsigned32(value)
    sign = F.when(F.shiftright(u, 31) == 1, F.lit(-1.0)).otherwise(F.lit(1.0))
    exp = F.shiftright(u, 23).bitwiseAND(0xFF)
    mant = u.bitwiseAND(0x7FFFFF).cast("double")
    mag = (
        F.when(exp == 0, mant * F.lit(2.0**-149))
        .when((exp == 255) & (mant == 0), F.lit(float("inf")))
        .when(exp == 255, F.lit(float("nan")))
        .otherwise((mant / F.lit(float(1 << 23)) + 1.0) * F.pow(F.lit(2.0), exp - 127))
    )
    return F.when(F.length(value) == 4, (sign * mag).cast("float"))


def decode_double(value: Column) -> Column:
    """8-byte little-endian IEEE 754 → double (NaN and infinities kept)."""
    bits = decode_long(value)
    sign = F.when(bits < 0, F.lit(-1.0)).otherwise(F.lit(1.0))
    exp = F.shiftright(bits, 52).bitwiseAND(0x7FF)
    mant = bits.bitwiseAND(0xFFFFFFFFFFFFF).cast("double")
    mag = (
        F.when(exp == 0, mant * F.lit(2.0**-537) * F.lit(2.0**-537))
        .when((exp == 2047) & (mant == 0), F.lit(float("inf")))
        .when(exp == 2047, F.lit(float("nan")))
        .otherwise((mant / F.lit(float(1 << 52)) + 1.0) * F.pow(F.lit(2.0), exp - 1023))
    )
    return F.when(F.length(value) == 8, sign * mag)


def decode_text(value: Column) -> Column:
    return F.when(F.length(value) > 0, F.decode(value, "UTF-8"))


# -- encoding -------------------------------------------------------------------
#
# A wide row repeats the sub-expressions of an encoder so often that one big
# expression would outgrow a JVM method.  ``encode_columns`` works in narrow
# projection steps; each names its intermediate results, so none is computed
# twice.  The steps are one nested SQL query: a load has hundreds of these
# expressions, and text is parsed and analysed in one call where column objects take
# a call for every operator.

# Mantissa bits, exponent bias and the bits of NaN of each floating type.
_FLOATING = {"DOUBLE": (52, 1023, 0x7FF8000000000000), "FLOAT": (23, 127, 0x7FC00000)}
_PAIRS = 0x00FF00FF00FF00FF
_QUADS = 0x0000FFFF0000FFFF


def _swapped(c: str, mask: int, bits: int) -> str:
    """Neighbouring groups of ``bits`` bits swapped; ``mask`` selects the lower ones."""
    return f"shiftleft({c} & {mask}L, {bits}) | (shiftrightunsigned({c}, {bits}) & {mask}L)"


def _magnitude(n: str, kind: str) -> str:
    """IEEE 754 bits, sign bit clear, from the magnitude ``_a_`` and its binary exponent ``_e_``."""
    mantissa, bias, nan = _FLOATING[kind]
    a, e = f"`_a_{n}`", f"`_e_{n}`"
    # Subnormals are scaled by 2^(bias - 1 + mantissa) in two exact steps: 2^1074 itself is no double.
    scale = bias - 1 + mantissa
    return (
        f"CAST(CASE WHEN {a} = 0 THEN 0L WHEN isnan({a}) THEN {nan}L"
        f" WHEN {a} = double('Infinity') THEN {(2 * bias + 1) << mantissa}L"
        f" WHEN {a} < {2.0 ** (1 - bias)!r}D THEN CAST({a} * {2.0 ** (scale // 2)!r}D * {2.0 ** (scale - scale // 2)!r}D AS BIGINT)"
        f" ELSE CAST({e} + {bias} AS BIGINT) * {1 << mantissa}L"
        f" + CAST(({a} / power(2D, {e}) - 1D) * {float(1 << mantissa)!r}D AS BIGINT) END AS BIGINT)")


@lru_cache(maxsize=None)
def _encoding_steps(columns: tuple[tuple[str, str], ...], prefix: str) -> tuple[tuple[str, ...], ...]:
    """Projections that turn typed columns into cell bytes, as lists of SQL expressions."""
    live = {n: f"`{n}`" for n, _ in columns}
    steps = []

    def step(new: dict[str, str], drop: str = "") -> None:
        for name in drop.split():
            for n, _ in columns:
                live.pop(f"_{name}_{n}", None)
        steps.append((*live.values(), *[f"{e} AS `{name}`" for name, e in new.items()]))
        live.update({name: f"`{name}`" for name in new})

    floats = [(n, t) for n, t in columns if t in _FLOATING]
    if floats:
        step({f"_x_{n}": f"CAST(CAST(`{n}` AS {t}) AS DOUBLE)" for n, t in floats})
        # -0.0 equals 0.0; only its text form keeps the sign.
        step({f"_s_{n}": f"(`_x_{n}` < 0 OR (`_x_{n}` = 0 AND startswith(CAST(`_x_{n}` AS STRING), '-'))) AND NOT isnan(`_x_{n}`)"
              for n, _ in floats} | {f"_a_{n}": f"abs(`_x_{n}`)" for n, _ in floats}, "x")
        step({f"_f_{n}": f"try_cast(floor(log2(`_a_{n}`)) AS INT)" for n, _ in floats})
        # The logarithm may round; exact powers of two correct it.
        step({f"_e_{n}": f"CASE WHEN power(2D, `_f_{n}`) > `_a_{n}` THEN `_f_{n}` - 1"
                         f" WHEN power(2D, `_f_{n}` + 1) <= `_a_{n}` THEN `_f_{n}` + 1 ELSE `_f_{n}` END" for n, _ in floats}, "f")
        step({f"_m_{n}": _magnitude(n, t) for n, t in floats}, "e a")
        step({f"_b_{n}": f"CASE WHEN `_s_{n}` THEN `_m_{n}` + shiftleft(1L, {63 if t == 'DOUBLE' else 31}) ELSE `_m_{n}` END"
              for n, t in floats}, "s m")
    bits = {n: f"`_b_{n}`" if t in _FLOATING else f"CAST(`{n}` AS BIGINT)" for n, t in columns if t in ("BIGINT", "INT", *_FLOATING)}
    wide = [n for n, t in columns if t in ("BIGINT", "DOUBLE")]
    if bits:
        step({f"_r_{n}": _swapped(b, _PAIRS, 8) for n, b in bits.items()}, "b")
        step({f"_q_{n}": _swapped(f"`_r_{n}`", _QUADS, 16) for n in bits}, "r")
    if wide:
        step({f"_w_{n}": f"shiftleft(`_q_{n}`, 32) | shiftrightunsigned(`_q_{n}`, 32)" for n in wide}, "")
    final = {"STRING": "encode(`{0}`, 'UTF-8')", "DATE": "encode(date_format(`{0}`, 'yyyy-MM-dd'), 'UTF-8')",
             "BIGINT": "unhex(lpad(hex(`_w_{0}`), 16, '0'))", "DOUBLE": "unhex(lpad(hex(`_w_{0}`), 16, '0'))",
             "INT": "unhex(lpad(hex(`_q_{0}` & 4294967295L), 8, '0'))", "FLOAT": "unhex(lpad(hex(`_q_{0}` & 4294967295L), 8, '0'))"}
    steps.append(tuple(f"{final[t].format(n)} AS `{prefix}{n}`" for n, t in columns))
    return tuple(steps)


def encode_columns(df: DataFrame, columns: list[tuple[str, str]], out_prefix: str = "_v_",
                   keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (default: all) and ``<out_prefix><name>``, the cell bytes of each ``(name, type)``.

    ``type`` is BIGINT, INT, DOUBLE, FLOAT, STRING or DATE.  NULL stays NULL.
    """
    carry = [f"`{c}`" for c in (df.columns if keep is None else keep)]
    held = [f"`_keep_{i}`" for i in range(len(carry))]
    # Renamed first, so that an encoded column can also be kept.
    steps = [[*[f"{c} AS {h}" for c, h in zip(carry, held, strict=True)], *[f"`{n}` AS `_in_{n}`" for n, _ in columns]]]
    steps += [[*held, *e] for e in _encoding_steps(tuple((f"_in_{n}", t) for n, t in columns), out_prefix)]
    steps.append([*[f"{h} AS {c}" for c, h in zip(carry, held, strict=True)],
                  *[f"`{out_prefix}_in_{n}` AS `{out_prefix}{n}`" for n, _ in columns]])
    query = "{source}"
    for expressions in steps:
        query = f"(SELECT {', '.join(expressions)} FROM {query})"
    return df.sparkSession.sql(query, source=df)
