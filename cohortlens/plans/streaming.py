"""Streaming jobs: the incrementally maintained image-store catalog."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cohortlens.session import output_path
from cohortlens.sources.tables import read_table
from cohortlens.streaming.ingest import read_catalog, start_catalog_stream


def image_ingest_stream(
    spark: SparkSession, data_dir: str, catalog: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Catalog every listed image file with its kind, shape and element count.

    The listing of ``data_dir`` is read as a stream and appended to the Parquet
    table ``catalog``, with progress in ``checkpoint`` (both default to the output
    folder). The query runs until everything listed so far is in
    the catalog; running it again with the same folders resumes from the saved
    progress and adds only files listed since, each once.
    """
    catalog = catalog or output_path(spark, "image_catalog")
    checkpoint = checkpoint or f"{catalog}-progress"
    arrays = read_table(spark, data_dir, "image_arrays")
    q = start_catalog_stream(
        spark, os.path.join(data_dir, "image_files.parquet"), arrays, catalog, checkpoint,
        available_now=True, max_files_per_trigger=max_files_per_trigger,
    )
    q.awaitTermination()
    return read_catalog(spark, catalog)


IMAGE_INGEST_STREAM_SQL = """
SELECT f.file_id, f.path,
  CASE
    WHEN f.path LIKE '%.hdr' THEN 'header'
    WHEN f.path LIKE 'oasis/%' AND f.path LIKE '%fseg.img' THEN 'segmented'
    WHEN f.path LIKE 'oasis/%' AND f.path LIKE '%.img' THEN 'masked'
    WHEN f.path LIKE 'adni/%' AND f.path LIKE '%brainmask.mgz' THEN 'brainmask'
    WHEN f.path LIKE 'oasis/%' AND f.path LIKE '%.gif' THEN 'preview'
    WHEN f.path LIKE 'dementia_stages/%' AND regexp_matches(f.path, '[.](jpg|jpeg|png)$') THEN 'stage'
    ELSE 'other'
  END AS kind,
  f.length, a.shape,
  CASE WHEN a.shape IS NULL THEN 0
    ELSE CAST(list_reduce(list_prepend(1::BIGINT, list_transform(a.shape, lambda x: x::BIGINT)), lambda p, x: p * x) AS BIGINT)
  END AS cells
FROM image_files f LEFT JOIN image_arrays a USING (file_id)
"""
