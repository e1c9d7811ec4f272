"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Every executor can reach that folder, so what lies there outlives the loss of any of them.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from marketmill.errors import MarketmillError


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise MarketmillError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="marketmill-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to reliable storage and return the checkpointed copy."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()
