"""Typed reading of tab-separated text: every layout comes back as written, and a line that does not fit stops the run."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from fixtures import TINY, frame
from ramify.functions.text import is_whole, whole_value
from ramify.operators import points, references
from ramify.sources import text_io


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_every_layout_comes_back_as_written(spark, scratch_dir):
    network = frame(spark, TINY)
    tables = {
        "segments": (network, network.schema),
        "slots": (references.daughter_slots(network), "id long, d1 long, d2 long, d3 long"),
        "points": (points.all_points(network), "tag string, id long, x float, y float, z float"),
        "parents": (points.parent_table(network), "id long, parents array<long>"),
    }
    for name, (table, layout) in tables.items():
        folder = os.path.join(scratch_dir, name)
        text_io.write_table_text(table, folder)
        back = text_io.read_table_text(spark, folder, layout)
        assert back.columns == table.columns
        assert rows(back) == rows(table)


def parse(spark, lines, layout):
    return text_io.parse_table_lines(spark.createDataFrame([(line,) for line in lines], "line string"), layout)


def test_fields_are_neither_trimmed_nor_quoted(spark):
    found = parse(spark, [' "a\r\t12.0\t-0.0\t2026-01-02', "\t\t\t", "b\t-9223372036854775808\tNaN\t"],
                  "name string, n long, x double, day date")
    assert repr(rows(found)) == repr(sorted([(' "a\r', 12, -0.0, datetime.date(2026, 1, 2)), ("", None, None, None),
                                            ("b", -2 ** 63, float("nan"), None)], key=repr))


@pytest.mark.parametrize("line", ["a\t12.5\t1.0", "a\t12", "a\t12\t1.0\t", "a\tx\t1.0", "a\t12\t1,5", "a\t 12\t1.0",
                                  "a\t9223372036854775808\t1.0", "a\t12\t1.0f", ""])
def test_a_line_that_does_not_fit_stops_the_run(spark, line):
    found = parse(spark, ["a\t1\t2", line], "name string, n long, x float")
    with pytest.raises(Exception, match="expected 3 fields"):
        found.select("name").collect()


def test_lists_take_the_rest_and_must_come_last(spark):
    assert rows(parse(spark, ["1\t2\t3.0", "4\t", "5\t6"], "id int, others array<long>")) == [(1, [2, 3]), (4, []), (5, [6])]
    with pytest.raises(ValueError):
        parse(spark, ["1"], "others array<long>, id int")


def test_whole_numbers_are_judged_by_their_digits(spark):
    texts = {"12": 12, "12.": 12, "012.000": 12, "1.2E1": 12, "120e-1": 12, "0E-30": 0, "-0": 0, "1.50E1": 15,
             "9223372036854775807": 2 ** 63 - 1, "-9223372036854775808": -2 ** 63, "9223372036854775808": None,
             "-9223372036854775809": None, "12.0000000000000000001": None, "1E-30": None, "12.5": None, "1.25E1": None,
             "125E-1": None, "1E99999999999": None, ".5": None}
    frame_ = spark.createDataFrame([(t,) for t in texts], "t string").select("t", F.when(is_whole("t"), whole_value("t")))
    assert {r[0]: r[1] for r in frame_.collect()} == texts


def test_folder_names_are_plain_text(spark, scratch_dir):
    for name in ("net 7", "50%25 ü+x", "plain"):
        os.makedirs(os.path.join(scratch_dir, name))
        with open(os.path.join(scratch_dir, name, "lines.tsv"), "w", encoding="utf-8") as out:
            out.write(f"in {name}\n")
    found = rows(text_io.read_tagged(spark, [scratch_dir]))
    assert found == sorted((n, f"in {n}") for n in ("net 7", "50%25 ü+x", "plain"))
