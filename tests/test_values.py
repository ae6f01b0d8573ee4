"""Known answers for number text, float spelling and path lengths."""

import numpy as np
from pyspark.sql import functions as F

from ramify.functions.text import float32_text, is_decimal, trim_space
from ramify.operators.graph import depth_profile, path_length_to_root


def test_line_separators_are_not_part_of_a_number(spark):
    texts = ["12", "12\u0085", "12\u2028", "12\n", "-.5e3"]
    frame = spark.createDataFrame([(t,) for t in texts], "t string").select(is_decimal("t"))
    assert [r[0] for r in frame.collect()] == [True, False, False, False, True]


def test_only_space_tab_and_carriage_return_are_trimmed(spark):
    frame = spark.createDataFrame([(" \t5\r",), ("\f5\x0b",)], "t string").select(trim_space("t"))
    assert [r[0] for r in frame.collect()] == ["5", "\f5\x0b"]


def test_powers_of_two_have_the_fewest_digits(spark):
    powers = [float(np.float32(2.0) ** k) for k in range(-126, 128)]
    rows = spark.createDataFrame([(v,) for v in powers], "v float").select("v", float32_text("v").alias("t")).collect()
    for row in rows:
        assert np.float32(row.t) == np.float32(row.v)
        digits = row.t.split("E")[0].replace(".", "").strip("0")
        shortest = np.format_float_scientific(np.float32(row.v), trim="-").split("e")[0].replace(".", "")
        assert len(digits) == len(shortest.strip("0")), (row.v, row.t)


def segments(spark, rows):
    frame = spark.createDataFrame(rows, "id bigint, a1 float, sx float, ex float, d1 bigint")
    return frame.select("*", *[F.lit(0.0).cast("float").alias(c) for c in ("sy", "sz", "ey", "ez")],
                        *[F.lit(0).cast("bigint").alias(c) for c in ("d2", "d3", "d4")])


def test_path_length_is_in_double_precision(spark):
    found = path_length_to_root(segments(spark, [(1, 1.0, 0.1, 1000000.3, 0)])).first().path_length
    assert found == float(np.float32(1000000.3)) - float(np.float32(0.1))


def test_depth_profile_of_known_networks(spark):
    rows = [(1, 1.0, 0, 1, 2), (2, 1.0, 1, 2, 3), (3, 1.0, 2, 3, 0), (4, -0.0, 0, 1, 5), (5, 0.0, 1, 2, 4), (6, None, 0, 1, 0)]
    found = {r.a1: tuple(r)[1:] for r in depth_profile(segments(spark, [(a, b, float(c), float(d), e) for a, b, c, d, e in rows])).collect()}
    assert found == {1.0: (2, 1.0, 0), 0.0: (None, None, 2), None: (0, 0.0, 0)}
