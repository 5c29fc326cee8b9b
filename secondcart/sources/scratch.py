"""Persist intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import functools
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from secondcart.sources.files import make_temporary_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder accessible to the driver and all executors.

    It must be configured except in local mode, which falls back to the system temp folder.
    """
    sc = spark.sparkContext
    configured_path = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_path:
        return configured_path
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


@functools.lru_cache(maxsize=32)
def _get_app_scratch_folder(spark: SparkSession, shared: str) -> str:
    return make_temporary_folder(spark, shared, "secondcart")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder. Data written there is kept until the run ends."""
    return f"{_get_app_scratch_folder(spark, get_shared_folder(spark))}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    This truncates the lineage like a reliable checkpoint. It also enables column pruning
    downstream and gives Spark accurate size statistics for join planning.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint, preserving its partitioning.

    Spark can clean up unreferenced checkpoints, so this suits work that repeats within one run.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(new_scratch_path(df.sparkSession, "checkpoints"))
    return df.checkpoint()
