"""Session helpers: checkpoint location and scratch paths for written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The folder comes from ``spark.checkpoint.dir`` (or a directory already set
    on the SparkContext). When neither is set, a ``_checkpoints`` folder under
    the SQL warehouse directory is used: the warehouse is the session's
    shared table location, so every executor can reach it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not conf:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        conf = f"{warehouse.rstrip('/')}/_checkpoints"
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint location for one job's tables."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df`` in the shared checkpoint folder, computed once.

    Lost executors then cost nothing: later stages read the checkpoint files.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
