"""Checkpoints and scratch paths for intermediate results that must survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame in the shared checkpoint directory and truncate its lineage."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.mkdtemp(prefix="tickwarden-")
