"""Where jobs write intermediate tables and outputs they make for themselves.

Jobs that need a written table (to cut lineage, or to publish a run's results when
no output folder is given) use the shared folder the cluster names as its
checkpoint directory, so every executor can read what another wrote and a lost
executor never takes a result with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory.

    It comes from `SparkContext.setCheckpointDir` or the `spark.checkpoint.dir`
    setting.  Only a local-mode session without one gets a fresh temporary folder;
    on a cluster a missing setting is an error, since a machine-local folder would
    not be visible to the other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="panelkit-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a shared folder: jobs write their working tables there."
    )


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint directory for one run of a job."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/panelkit-runs/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a working table to the shared folder and read it back.

    This cuts the lineage, computes a table used twice once, and tells Spark the table's
    real size, so that joins with a small one broadcast it and leave the other side in place.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
