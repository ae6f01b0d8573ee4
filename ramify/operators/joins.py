"""Joins on integer keys of which one may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_join(rows: DataFrame, others: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Equi-join on a long ``key`` whose oversized partitions adaptive execution can divide.

    Spark divides a skewed partition only when both inputs of the join were
    shuffled for it. A side that comes from an aggregation by the same key is
    not shuffled again, so one hot key would stay in one task. Joining on the
    complement of the key makes both shuffles happen; ``others`` should be the
    narrow side.
    """
    renamed = others.withColumnRenamed(key, "_other")
    joined = rows.join(renamed, F.bitwise_not(rows[key]) == F.bitwise_not(renamed["_other"]), how)
    return joined.drop("_other")
