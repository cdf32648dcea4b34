"""Incremental image-store catalog with Structured Streaming.

New listings of the image store (Parquet files of ``file_id, path, length,
modification_time`` rows) arrive in a folder. Each micro-batch classifies the
newly listed files by path and left-joins them to the decoded-array table for
their shape. The element count is the product of the shape, so the voxel
column itself is never read. Rows are appended to a Parquet catalog through the
file sink. The sink commits each batch once against the query's checkpoint, so a
query stopped at any point and started again with the same checkpoint resumes
where it stopped and appends every file exactly once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortlens.operators.imaging import file_kind
from cohortlens.sources.tables import SCHEMAS

CATALOG_COLUMNS = ["file_id", "path", "kind", "length", "shape", "cells"]


def array_shapes(arrays: DataFrame) -> DataFrame:
    """(file_id, shape, cells) of the decoded arrays; only the key and shape columns are scanned."""
    cells = F.aggregate("shape", F.lit(1).cast("long"), lambda acc, d: acc * d.cast("long"))
    return arrays.select("file_id", "shape", cells.alias("cells"))


def catalog_rows(files: DataFrame, shapes: DataFrame) -> DataFrame:
    """Catalog rows for listed files: kind from the path, shape and element count
    where the file has a decoded array, otherwise a null shape and 0 cells.

    Works on a batch or a streaming ``files`` frame (a stream-static left join)."""
    j = files.join(shapes, "file_id", "left")
    return j.select(
        F.col("file_id").cast("long").alias("file_id"),
        "path",
        file_kind(F.col("path")).alias("kind"),
        F.col("length").cast("long").alias("length"),
        "shape",
        F.coalesce(F.col("cells"), F.lit(0).cast("long")).alias("cells"),
    )


def listing_stream(spark: SparkSession, listing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of listed files from ``listing``: a folder of Parquet parts, or one
    Parquet file (its folder is watched for that file name only)."""
    reader = spark.readStream.schema(SCHEMAS["image_files"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    path = listing.rstrip("/")
    if path.endswith(".parquet") and not _is_dir(spark, path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def start_catalog_stream(
    spark: SparkSession,
    listing: str,
    arrays: DataFrame,
    catalog: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start appending catalog rows for files arriving in ``listing`` to the Parquet
    table ``catalog``; progress is kept in ``checkpoint`` (shared storage).

    ``available_now`` processes everything listed so far and stops; otherwise the
    query runs continuously, every ``processing_time`` if given.
    """
    rows = catalog_rows(listing_stream(spark, listing, max_files_per_trigger), array_shapes(arrays))
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("path", catalog)
        .option("checkpointLocation", checkpoint)
        .queryName(f"image-catalog-{abs(hash(catalog)) % 10**8}")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_catalog(spark: SparkSession, catalog: str) -> DataFrame:
    """The catalog table as committed by the stream (the file sink's log decides
    which files belong to it, so partial writes of a failed batch are never read)."""
    return spark.read.parquet(catalog).select(*CATALOG_COLUMNS)
