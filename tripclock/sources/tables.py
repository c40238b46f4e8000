"""Reading the Parquet tables of a table folder (one ``<name>.parquet`` per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read one Parquet table, declaring ``schema`` when given so nothing is inferred."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(folder, name))
    if schema is not None:
        df = df.select(*schema.fieldNames())
    return df


def stream_location(spark: SparkSession, path: str) -> tuple[str, str]:
    """Folder and file-name filter to stream the Parquet table stored at ``path``.

    A file stream reads a folder: a table stored as a folder of part files is
    streamed as it is, a table stored as a single file is streamed from its
    folder with a filter on its name.
    """
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hadoop_path).isDirectory():
        return path, "*.parquet"
    folder, _, name = path.rstrip("/").rpartition("/")
    return folder, name
