"""Session-level helpers shared by all jobs."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Event times are epoch based; render and bucket them in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    It is taken from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory). Jobs that persist state or write results need it to be on
    storage every executor can reach, so on a cluster a missing setting is an
    error. In local mode one process does all the work, and a fresh temporary
    folder is used for the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[[^]]*\])?", spark.sparkContext.master):
        root = tempfile.mkdtemp(prefix="keyflow-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder)"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/keyflow-runs/{job}/{uuid.uuid4().hex}"


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and continue from there.

    Used between stages of multi-step pipelines whose later steps read the
    same intermediate result several times (a window pass and its chunk
    summary): the upstream work runs once instead of once per reader, and the
    cut lineage means a lost executor costs a re-read, not a recomputation.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_root(df.sparkSession)}/rdd-checkpoints")
    return df.checkpoint(eager=True)
