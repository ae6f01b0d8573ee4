"""Session helpers: a tuned session builder and the checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import SparkSession


def build_session(app_name: str = "ramify", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Return a session with the settings the jobs are written for.

    Adaptive execution re-plans joins and coalesces partitions at run time, and
    its skew handling splits oversized join partitions (network 1 alone holds a
    tenth of every table). Timestamps are handled in UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, setting it up from the session.

    Iterative jobs cut their lineage with ``DataFrame.checkpoint()``, which
    writes to ``spark.checkpoint.dir``. On a cluster that setting must name a
    shared folder; a single-machine ``local`` session without it gets a fresh
    folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="ramify-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def materialize(df):
    """Compute a DataFrame once and cut its lineage with a reliable checkpoint.

    The rows are cached first, so the checkpoint job saves the cached rows
    instead of computing them a second time; the saved copy lives in
    ``spark.checkpoint.dir`` and survives lost executors.
    """
    checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    frozen = cached.checkpoint(eager=True)
    cached.unpersist(blocking=False)
    return frozen


def store(df):
    """Compute a DataFrame once and cut its lineage by writing it as Parquet and reading it back.

    Iterative jobs pass narrow tables of any size from round to round. As columns they are
    much smaller and faster to read than checkpointed rows, take no memory between rounds,
    and tell the next round their size, so joins with what is small become broadcasts.
    The files lie beside the checkpoints.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
