"""Column expressions for export text."""

import random
import struct

import numpy as np
from pyspark.sql import functions as F

from ramify.functions.text import float32_text, is_decimal, is_whole, split_fields, trim_space, whole_value


def shortest(f):
    f = np.float32(f)
    if f == 0:
        return "-0.0" if np.signbit(f) else "0.0"
    a = abs(float(f))
    if 1e-3 <= a < 1e7:
        s = np.format_float_positional(f, unique=True, trim="0")
        return s + "0" if s.endswith(".") else s
    m, e = np.format_float_scientific(f, unique=True, trim="0", exp_digits=1).split("e")
    return (m + "0" if m.endswith(".") else m) + "E" + str(int(e))


def test_float32_text_matches_shortest_round_trip(spark):
    rnd = random.Random(5)
    vals = [0.0, -0.0, 12.0, 0.5, 16777217.0, 1e-4, 1e7, 9999999.0, 0.001, 19781.0625, 3000000535.0, -0.25,
            1.4e-45, 3.4028235e38, 123456.79]
    while len(vals) < 3000:
        f = struct.unpack("<f", struct.pack("<I", rnd.getrandbits(32)))[0]
        if np.isfinite(f):
            vals.append(float(f))
    df = spark.createDataFrame([(v,) for v in vals], "v double").select(F.col("v").cast("float").alias("f"))
    rows = df.select("f", float32_text("f").alias("s")).collect()
    bad = [(r.f, r.s) for r in rows if r.s != shortest(r.f)]
    assert bad == []


def test_float32_text_examples(spark):
    df = spark.createDataFrame([(12.0,), (0.5,), (-0.0,), (16777217.0,), (0.0001,), (None,)], "v float")
    got = [r[0] for r in df.select(float32_text("v")).collect()]
    assert got == ["12.0", "0.5", "-0.0", "1.6777216E7", "1.0E-4", None]


def test_split_keeps_empty_fields(spark):
    df = spark.createDataFrame([("a\t\tb\t",), ("",)], "line string")
    got = [r[0] for r in df.select(split_fields("line")).collect()]
    assert got == [["a", "", "b", ""], [""]]


def test_number_checks(spark):
    texts = ["12", "12.0", "1.2E1", "-0", " 7 ", "123.5", "n/a", "1,5", "", ".5", "5.", "+3", "1e-30", "9" * 25]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(trim_space("t").alias("t"))
    got = {r.t: (r.dec, r.whole, r.v) for r in df.select(
        "t", is_decimal("t").alias("dec"), is_whole("t").alias("whole"), whole_value("t").alias("v")).collect()}
    assert got["12"] == (True, True, 12)
    assert got["12.0"] == (True, True, 12)
    assert got["1.2E1"] == (True, True, 12)
    assert got["-0"] == (True, True, 0)
    assert got["7"] == (True, True, 7)
    assert got["123.5"][:2] == (True, False)
    assert got["n/a"][0] is False and got["1,5"][0] is False and got[""][0] is False
    assert got[".5"][:2] == (True, False)
    assert got["5."] == (True, True, 5)
    assert got["+3"] == (True, True, 3)
    assert got["1e-30"][:2] == (True, False)
    assert got["9" * 25][:2] == (True, False)
