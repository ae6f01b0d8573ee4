"""Arrow batch helpers for the operators that compute in Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def append_columns(df: DataFrame, added: T.StructType, compute: Callable[[pa.RecordBatch], list],
                   without: tuple[str, ...] = ()) -> DataFrame:
    """``df`` plus the ``added`` columns, computed batch by batch without a shuffle.

    ``compute`` gets an Arrow batch and returns one Arrow array per added
    column. Columns named in ``without`` are there for ``compute`` but not
    returned. A column of ``df`` with the name of an added one is replaced.
    """
    taken = {f.name.lower() for f in added}
    inputs = df.select(*[f"`{c}`" for c in df.columns if c.lower() not in taken])
    kept = [i for i, c in enumerate(inputs.columns) if c not in without]
    names = [*[inputs.columns[i] for i in kept], *[f.name for f in added]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*[batch.column(i) for i in kept], *compute(batch)], names=names)

    return inputs.mapInArrow(run, T.StructType([*[inputs.schema.fields[i] for i in kept], *added.fields]))


def texts_as_bytes(column: pa.Array) -> list:
    """UTF-8 bytes of a string column, None for null."""
    return column.cast(pa.binary()).to_pylist()


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called that."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
