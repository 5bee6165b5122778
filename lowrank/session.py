"""Session-level helpers: the checkpoint folder and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows above which a side table is not broadcast and Spark plans a shuffle join instead.
BROADCAST_MAX_ROWS = 200_000
# Bytes of per-column model state (D·d doubles) up to which it is broadcast to the cells.
BROADCAST_MAX_MODEL_BYTES = 256 * 1024 * 1024


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder used to cut lineage, as the cluster configures it.

    The cluster names a shared folder in ``spark.checkpoint.dir``.  Only a local session
    without that setting gets a fresh private folder, so a test can run unconfigured.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; iterative jobs need a shared folder "
                "to cut lineage on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="lowrank-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a fresh parquet table under the shared checkpoint folder and
    read it back, which cuts lineage and survives the loss of executors."""
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), f"table-{uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_observed(df: DataFrame, metrics: list, keep=None) -> tuple[DataFrame, dict]:
    """Materialize ``df`` (rows passing ``keep``, when given) and compute the aggregate
    ``metrics`` over all of its rows in the same job."""
    from pyspark.sql import Observation

    obs = Observation(f"obs_{uuid.uuid4().hex}")
    observed = df.observe(obs, *metrics)
    if keep is not None:
        observed = observed.filter(keep)
    out = materialize(observed)
    return out, obs.get


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only after counting it; larger sides are left to a shuffle join."""
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local or cluster)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, as tables of several part files are."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def input_signature(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the size, file count and modification time of each input path, so saved
    results can be reused only while their inputs are unchanged."""
    import hashlib

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    h = hashlib.sha1()
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        summary = fs.getContentSummary(p)
        status = fs.getFileStatus(p)
        h.update(f"{path}|{summary.getLength()}|{summary.getFileCount()}|{status.getModificationTime()}".encode())
    return h.hexdigest()
