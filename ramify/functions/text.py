"""Column expressions for tab-separated export text.

All but the float spelling are built-in Spark expressions, which run inside
whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

import sys
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TAB = "\t"
# White space trimmed around a field: space, tab and carriage return.
WHITE_SPACE = " \t\r"
# A decimal number: optional sign, digits with an optional point (or a point
# and digits), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
_BIGINT_MAX = 9223372036854775807


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line) -> Column:
    """Split on every tab, keeping empty fields, trailing ones included.

    An empty line gives one empty field.
    """
    return F.split(_col(line), TAB, -1)


def join_fields(*cols) -> Column:
    """Join columns with tabs; a null becomes an empty field."""
    return F.concat_ws(TAB, *[F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols])


def trim_space(c) -> Column:
    """Remove white space from both ends of a text column."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def is_blank(c) -> Column:
    return trim_space(c) == F.lit("")


def is_decimal(c) -> Column:
    """True when the (already trimmed) text is a decimal number."""
    return _col(c).rlike(DECIMAL_PATTERN)


def _decimal(c: Column) -> Column:
    # Exact value with up to 20 integer and 18 fraction digits, or null.
    return c.try_cast("decimal(38,18)")


def is_whole(c) -> Column:
    """True when validated decimal text is a whole number in the 64-bit range.

    The digits decide, not a rounded value: ``12.00`` is whole and
    ``12.0000000000000000001`` is not. With an exponent, the decimal form catches
    fractions too small for a double to see, and the double form those too small
    for 18 decimal places (``1E-30``).
    """
    text = _col(c)
    value, double = _decimal(text), text.try_cast("double")
    plain = text.rlike(r"^[+-]?[0-9]*[.]?0*\z")
    scaled = text.rlike("[eE]") & (value == F.floor(value)) & (double == F.floor(double))
    return value.isNotNull() & (plain | scaled) & value.between(
        F.lit(-_BIGINT_MAX - 1).cast("decimal(38,18)"), F.lit(_BIGINT_MAX).cast("decimal(38,18)"))


def whole_value(c) -> Column:
    """The bigint value of validated whole-number text (``12``, ``12.0``, ``1.2E1``)."""
    return _decimal(_col(c)).cast("bigint")


def positive_zero(c) -> Column:
    """Replace -0.0 with 0.0 and keep every other value, nulls included."""
    v = _col(c)
    return F.when(v == 0, F.lit(0.0).cast("float")).otherwise(v)


def float32_value(c) -> Column:
    """Nearest float32 of validated decimal text, with -0 read as 0."""
    return positive_zero(_col(c).try_cast("float"))


def _spell(values: pa.Array) -> pa.Array:
    """Text of float32 values; Arrow finds the shortest digits, and this sets them in plain or scientific notation."""
    numbers = values.cast(pa.float32())
    size = pc.abs(numbers)
    text = numbers.cast(pa.string())
    text = pc.if_else(pc.match_substring(text, "."), text, pc.binary_join_element_wise(text, "0", "."))
    plain = pc.or_(pc.equal(size, 0), pc.and_(pc.greater_equal(size, np.float32(1e-3)), pc.less(size, 1e7)))
    rest = pc.and_(pc.is_valid(numbers), pc.invert(plain))
    if not pc.any(rest).as_py():
        return text
    others = []
    for number in numbers.filter(rest).cast(pa.string()).to_pylist():
        if number in ("nan", "inf", "-inf"):
            others.append({"nan": "NaN", "inf": "Infinity", "-inf": "-Infinity"}[number])
            continue
        sign, digits, exponent = Decimal(number).normalize().as_tuple()
        digits = "".join(map(str, digits))
        others.append(f"{'-' * sign}{digits[0]}.{digits[1:] or 0}E{exponent + len(digits) - 1}")
    return pc.replace_with_mask(text, rest, pa.array(others, pa.string()))


def _spell_lists(lists: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(lists.offsets, _spell(lists.values), mask=lists.is_null())


def float32_text(c) -> Column:
    """Shortest text that reads back as the same float32.

    The spelling has the fewest significant digits that round-trip. It is plain
    notation with at least one digit after the point when
    ``0.001 <= |v| < 10^7`` (``12.0``, ``0.5``, ``-0.0``), and otherwise one
    digit, a point, the remaining digits and ``E`` with the exponent
    (``1.6777216E7``, ``1.0E-4``). Null stays null.

    Spark's own cast does not always give the fewest digits, and the search for them is
    costly as an expression, so whole Arrow batches are spelled in Python workers.
    """
    return F.arrow_udf(_spell, T.StringType())(_col(c).cast("float"))


def float32_texts(c) -> Column:
    """:func:`float32_text` of every element of a list."""
    return F.arrow_udf(_spell_lists, T.ArrayType(T.StringType()))(_col(c).cast("array<float>"))


# Tasks carry this module's functions with them, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
