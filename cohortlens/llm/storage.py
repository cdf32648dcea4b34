"""Tables and files in the shared work folder, and rows told apart by their content."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.session import scratch_path

#: White space between words: space and the control characters from tab to carriage return.
BLANKS = " \t\n\x0b\f\r"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """``df`` written as a table in the shared work folder and read back.

    Later jobs restart from the files, so a lost executor costs only its running tasks,
    and what Python or a generated id produced stays the same however often it is read.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path, **options)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Lets Spark delete the shuffle files of a query once it has ended.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored_alone(df: DataFrame, name: str, **options: str) -> DataFrame:
    """``stored`` in less space, and what was shuffled for it is deleted at once, not when the driver next collects garbage."""
    conf = df.sparkSession.conf
    before = conf.get(CLEANUP, None)
    conf.set(CLEANUP, "true")
    try:
        return stored(df, name, compression="zstd", **options)
    finally:
        conf.unset(CLEANUP) if before is None else conf.set(CLEANUP, before)


def row_key(id_col: str, *content: str) -> Column:
    """Tells rows apart that share an id: the same for equal rows only, in every run."""
    return F.xxhash64(F.col(id_col), *[F.col(c) for c in content])


def new_file(folder: str, suffix: str) -> str:
    """A file name no other task attempt uses; a repeated task leaves the first try's file unread."""
    return f"{folder}/{uuid.uuid4().hex}{suffix}"


def write_file(path: str, *parts: bytes) -> None:
    from pyarrow import fs

    store, name = fs.FileSystem.from_uri(path)
    with store.open_output_stream(name, compression=None) as out:
        for part in parts:
            out.write(part)


def read_file(path: str) -> bytes:
    from pyarrow import fs

    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_file(name) as src:
        return src.read()


def make_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared work folder, as a path that ``pyarrow.fs`` can open."""
    from pyarrow import fs

    path = scratch_path(spark, name)
    store, local = fs.FileSystem.from_uri(path)
    store.create_dir(local, recursive=True)
    return path
