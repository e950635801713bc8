"""Session helpers shared by all jobs.

Jobs that persist intermediate results or outputs need a folder that every
executor can reach.  The cluster names it in ``spark.checkpoint.dir``; we
read that setting from the session and only fall back to a fresh local
folder when the session runs in local mode without one (tests, laptops).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide working folder (no trailing slash).

    Order: the SparkContext checkpoint folder if one was set, then the
    ``spark.checkpoint.dir`` setting, then (local master only) a new folder
    under the system temporary directory, which also becomes the checkpoint
    folder of the context.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for the cluster"
        )
    key = id(sc)
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="catalink-")
        sc.setCheckpointDir(_LOCAL_FALLBACK[key])
    return (sc.getCheckpointDir() or _LOCAL_FALLBACK[key]).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below :func:`shared_dir` for one run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise ``df`` as Parquet in the shared folder and return it read back.

    A written table survives executor loss (unlike cached or locally
    checkpointed data), keeps iterative plans (graph rounds, greedy rounds)
    from growing, and lets a result that several branches read be computed
    once.  Parquet is columnar and compressed, so this is also cheaper than
    an RDD checkpoint of serialized rows.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")
