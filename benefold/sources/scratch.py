"""Scratch storage that survives executor loss.

Each application gets a subfolder of the shared directory set in `spark.checkpoint.dir`. Results
may still reference it, so it is not cleaned up; it is safe to delete once the application ends.
"""

import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from benefold.sources.parquet_files import read_parquet

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="benefold-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    app_dir = f"benefold-{spark.sparkContext.applicationId}"
    return posixpath.join(
        _get_checkpoint_dir(spark), app_dir, f"{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to scratch storage as Parquet and return a DataFrame that reads it.

    This truncates the lineage. Unlike a cache, the copy survives executor loss, supports column
    pruning and gives the optimizer accurate size statistics.
    """
    path = scratch_folder(df.sparkSession, prefix)
    df.write.parquet(path)
    return read_parquet(df.sparkSession, [path], df.schema)
