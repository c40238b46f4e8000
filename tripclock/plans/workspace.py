"""Fresh output folders under the cluster's shared checkpoint folder.

Jobs that must materialise a table (a stored result, a staged CSV folder, a
stream checkpoint) and are not given a path write under
``spark.checkpoint.dir`` (or the folder set with ``setCheckpointDir``), which every
executor must reach. Without it they raise, but for a session on a single machine, which
uses its warehouse folder. Each call gets a new
sub-folder, so runs never share or clean up each other's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
WAREHOUSE_DIR_KEY = "spark.sql.warehouse.dir"


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by the session for checkpoints and intermediate tables."""
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not folder and spark.sparkContext.master.startswith("local"):
        folder = spark.conf.get(WAREHOUSE_DIR_KEY, None)
    if not folder:
        raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors")
    return folder.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give the SparkContext a checkpoint folder under the shared folder if it has none."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_folder(spark)}/checkpoints")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder path under the shared folder."""
    return f"{shared_folder(spark)}/tripclock/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under the session's shared folder and read it back.

    Work before this point is never repeated, and a lost executor costs no more
    than the tasks it was running.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
