"""Parquet tables that only grow: a folder of numbered versions, each with the rows it added.

A table's state at a version is all rows up to it. Writers never replace each other's
rows, whatever order they end in, and a failed write leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it knows it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _versions(spark: SparkSession, table: str) -> dict[int, bool]:
    """Each version's number, and whether it was written to the end."""
    fs, path = file_system(spark, table)
    if not fs.exists(path):
        return {}
    folders = [st.getPath() for st in fs.listStatus(path)]
    return {int(f.getName()[2:]): fs.exists(f.suffix("/_SUCCESS")) for f in folders if f.getName().startswith("v=")}


def latest_version(spark: SparkSession, table: str) -> int:
    """Number of the newest finished version; 0 for a table that has none."""
    return max((v for v, done in _versions(spark, table).items() if done), default=0)


def table_rows(spark: SparkSession, table: str, schema: StructType, after: int = 0, upto: int | None = None) -> DataFrame:
    """Rows that the versions from ``after`` (exclusive) to ``upto`` (default: the newest) added."""
    paths = [f"{table.rstrip('/')}/v={v:06d}" for v, done in sorted(_versions(spark, table).items())
             if done and v > after and (upto is None or v <= upto)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def add_version(rows: DataFrame, table: str, version: int | None = None) -> int:
    """Write ``rows`` as a new version and return its number; a version that exists is an error."""
    if version is None:
        version = max(_versions(rows.sparkSession, table), default=0) + 1
    rows.write.mode("errorifexists").parquet(f"{table.rstrip('/')}/v={version:06d}")
    return version
