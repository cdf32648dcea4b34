"""Session helpers: a local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(
    cpus: str | int = "*", shuffle_partitions: int = 8, app: str = "cohortlens", checkpoint_dir: str | None = None
) -> SparkSession:
    """A local session with the settings this library is tested under.

    ``checkpoint_dir`` is used only when the environment names no checkpoint folder;
    the setting is static, so it can only be given before the session starts.
    """
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return (
        builder.master(f"local[{cpus}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present (it names storage every executor can
    reach). Only in local mode, where no shared storage exists, is a fresh temporary
    folder taken and registered as the session's checkpoint folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if base:
        return base.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    base = tempfile.mkdtemp(prefix="cohortlens-")
    spark.sparkContext.setCheckpointDir(base)
    return base


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialize ``df`` in the shared checkpoint folder so later stages restart from it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_table(df, name: str):
    """``df`` written as Parquet under the shared checkpoint root and read back; later jobs restart from the files."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


OUTPUT_DIR_SETTING = "spark.cohortlens.output.dir"


def output_path(spark: SparkSession, name: str) -> str:
    """Where a job writes its table ``name`` when the caller gives no path.

    With ``spark.cohortlens.output.dir`` set, that shared folder holds one table per
    name (rewritten by each run); otherwise a new folder under the checkpoint root
    is taken for every run.
    """
    base = spark.conf.get(OUTPUT_DIR_SETTING, None)
    if base:
        return f"{base.rstrip('/')}/{name}"
    return scratch_path(spark, name)
