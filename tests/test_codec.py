import math
import struct

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellload.functions import codec
from cellload.functions.keys import binary_key, key_value


def _encode_all(spark, values, schema):
    df = spark.createDataFrame([(v,) for v in values], f"x {schema}")
    return df


def test_golden_integer_bytes(spark):
    df = spark.createDataFrame([(0,), (258,), (-2,), (2147483647,), (1,), (4294967296,)], "x long")
    out = codec.encode_columns(df.withColumn("i", F.col("x")), [("x", "BIGINT"), ("i", "INT")], keep=["x"])
    got = {r.x: (bytes(r._v_x).hex().upper(), bytes(r._v_i).hex().upper()) for r in out.collect()}
    assert got[0] == ("0000000000000000", "00000000")
    assert got[258][1] == "02010000"
    assert got[-2] == ("FEFFFFFFFFFFFFFF", "FEFFFFFF")
    assert got[2147483647][1] == "FFFFFF7F"
    assert got[1][0] == "0100000000000000"
    assert got[4294967296][0] == "0000000001000000"


def test_golden_float_bytes(spark):
    df = spark.createDataFrame([(-5.0,), (19.99,), (1.5,), (-0.0,)], "x double")
    out = codec.encode_columns(df.withColumn("f", F.col("x")), [("x", "DOUBLE"), ("f", "FLOAT")], keep=[])
    got = [(bytes(r._v_x).hex().upper(), bytes(r._v_f).hex().upper()) for r in out.collect()]
    assert got[0][1] == "0000A0C0"
    assert got[1] == ("3D0AD7A370FD3340", "85EB9F41")
    assert got[2][0] == "000000000000F83F"
    assert got[3][0] == "0000000000000080"


doubles = st.floats(allow_nan=True, allow_infinity=True, width=64)


@settings(max_examples=30, deadline=None)
@given(st.lists(doubles, min_size=1, max_size=200))
def test_doubles_match_struct(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    out = codec.encode_columns(df, [("x", "DOUBLE")], keep=["x"]).collect()
    for r in out:
        if math.isnan(r.x):
            assert bytes(r._v_x) == struct.pack("<d", float("nan"))
        else:
            assert bytes(r._v_x) == struct.pack("<d", r.x)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(width=32, allow_nan=False), min_size=1, max_size=200))
def test_floats_match_struct(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    out = codec.encode_columns(df, [("x", "FLOAT")], keep=["x"]).collect()
    for r in out:
        assert bytes(r._v_x) == struct.pack("<f", r.x)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(min_value=-(2**63), max_value=2**63 - 1), min_size=1, max_size=200))
def test_longs_and_keys_round_trip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x long")
    enc = codec.encode_columns(df, [("x", "BIGINT")], keep=["x"])
    out = enc.select(
        "x", "_v_x", codec.decode_long(F.col("_v_x")).alias("back"),
        binary_key(F.col("x")).alias("k"), key_value(binary_key(F.col("x"))).alias("kv"),
    ).collect()
    for r in out:
        assert bytes(r._v_x) == struct.pack("<q", r.x)
        assert r.back == r.x
        expected = "-0b" + bin(-r.x)[2:] if r.x < 0 else "0b" + bin(r.x)[2:]
        assert r.k == expected
        assert r.kv == r.x


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(min_value=-(2**31), max_value=2**31 - 1), min_size=1, max_size=200))
def test_ints_round_trip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x int")
    out = codec.encode_columns(df, [("x", "INT")], keep=["x"])
    for r in out.select("x", "_v_x", codec.decode_int(F.col("_v_x")).alias("back")).collect():
        assert bytes(r._v_x) == struct.pack("<i", r.x)
        assert r.back == r.x


def test_float_decode_keeps_specials(spark):
    raw = [struct.pack("<f", v) for v in (1.5, float("inf"), -2.25)] + [struct.pack("<I", 0x7FC00000), b"", b"abc"]
    df = spark.createDataFrame([(bytearray(b),) for b in raw], "v binary")
    got = [r[0] for r in df.select(codec.decode_float(F.col("v"))).collect()]
    assert got[0] == 1.5 and got[1] == float("inf") and got[2] == -2.25
    assert math.isnan(got[3])
    assert got[4] is None and got[5] is None
