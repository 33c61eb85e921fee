"""Session helpers: table loading and the shared work folder."""

from __future__ import annotations

import uuid

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings the jobs are designed for: adaptive execution re-plans joins from
# runtime sizes (switching to a broadcast only below the threshold), splits
# skewed join partitions and coalesces small shuffle partitions.  Set them
# when building the session; size shuffle partitions and file splits to the
# cluster (about 128-256 MB per task).
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is taken from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  Jobs that write intermediate tables put them below it so that a
    lost executor never loses data only it held.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared storage and read it back.

    Values that depend on how rows are spread over tasks stay as they are from
    then on, and a lost executor costs one step instead of the whole lineage.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


TASK_ROWS = 250_000


def spread(df: DataFrame, *keys: str, rows: int | None = None, least: int = 1) -> DataFrame:
    """``df`` dealt out by ``keys`` to as many tasks as its rows fill, about ``TASK_ROWS`` each.

    There are at least ``least`` tasks; without ``keys`` rows are dealt in turn.
    A fixed number of shuffle partitions makes each task hold more of a larger
    table; here tasks stay the same size and their number grows.  The rows are
    counted first unless ``rows`` is given, so ``df`` should be cheap to read.
    """
    rows = df.count() if rows is None else rows
    return df.repartition(max(least, -(-rows // TASK_ROWS)), *keys)


def input_state(spark: SparkSession, path: str) -> tuple:
    """Number, size and change times of the files at ``path`` in one row; no file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    row = files.agg(
        F.count("*"), F.sum("length"), F.max("modificationTime").cast("string"),
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return tuple(row)


_STORED: dict[tuple, tuple[tuple, str]] = {}


def stored_table(spark: SparkSession, name: str, inputs: list[str], build: Callable[[], DataFrame],
                 fresh: bool = False) -> DataFrame:
    """The table ``name`` derived from the files at ``inputs``, stored once per application.

    It is built again when an input file was added, removed or changed since,
    and always with ``fresh``.  A file holds at most ``TASK_ROWS`` rows: Spark cuts
    a table into tasks by bytes, and a large file of well-packed columns would give
    one task many millions of rows to hold while it deals them out.
    """
    key = (spark.sparkContext.applicationId, name, *inputs)
    state = tuple(input_state(spark, path) for path in inputs)
    known = _STORED.get(key)
    if fresh or known is None or known[0] != state:
        path = f"{run_dir(spark, name)}/{name}"
        build().write.option("maxRecordsPerFile", TASK_ROWS).parquet(path)
        _STORED[key] = known = (state, path)
    return spark.read.parquet(known[1])


def has_shared_dir(spark: SparkSession) -> bool:
    """Whether the session or its context names a shared folder."""
    return bool(spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir())
