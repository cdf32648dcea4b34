"""Declared schemas of the study tables and a reader that applies them.

Reading with a declared schema (never inference) keeps types stable across files,
lets the scan prune columns and push filters, and turns NaN in floating columns
into null, so that every later comparison treats a missing measure as missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _schema(spec: str) -> T.StructType:
    kinds = {
        "long": T.LongType(),
        "int": T.IntegerType(),
        "double": T.DoubleType(),
        "string": T.StringType(),
        "ts": T.TimestampType(),
        "ints": T.ArrayType(T.IntegerType()),
        "shorts": T.ArrayType(T.ShortType()),
    }
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(T.StructField(name, kinds[kind], True))
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {
    # One row per subject visit, as exported (longitudinal clinical table).
    "clinical_visits": _schema(
        "rid long, ptid string, viscode string, site int, colprot string, origprot string, "
        "examdate string, dx_bl string, age double, ptgender string, pteducat int, "
        "ptethcat string, ptraccat string, ptmarry string, apoe4 int, fdg double, "
        "abeta string, tau string, ptau string, cdrsb double, adas11 double, adas13 double, "
        "mmse double, ravlt_immediate double, faq double, moca double, ventricles double, "
        "hippocampus double, wholebrain double, entorhinal double, fusiform double, "
        "icv double, dx string, fldstreng string, fsversion string, years_bl double, "
        "month int, update_stamp ts"
    ),
    # One row per processed scan listed for download.
    "scan_catalog": _schema(
        "image_data_id string, subject string, group string, sex string, age int, "
        "visit string, modality string, description string, type string, acq_date string, "
        "format string, downloaded string"
    ),
    # One row per cross-sectional MRI session.
    "mri_sessions": _schema(
        "id string, mf string, hand string, age int, educ int, ses int, mmse double, "
        "cdr double, etiv double, nwbv double, asf double, delay int"
    ),
    # One row per file of the image store.
    "image_files": _schema("file_id long, path string, length long, modification_time ts"),
    # Decoded voxels of readable image files, row-major.
    "image_arrays": _schema("file_id long, shape ints, data shorts"),
    # One row per scoring of an id by a model.
    "model_scores": _schema(
        "id string, model string, dataset string, prob double, y_true int, scored_at ts"
    ),
    # One row per logged epoch of a training run.
    "training_history": _schema(
        "run_id string, epoch int, loss double, accuracy double, val_loss double, "
        "val_accuracy double, logged_at ts"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, nan_to_null: bool = True) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema.

    Floating columns have NaN replaced by null (``nanvl`` keeps the projection in
    generated code and leaves other columns untouched).
    """
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(data_dir, name))
    if not nan_to_null:
        return df
    doubles = [f.name for f in schema.fields if isinstance(f.dataType, T.DoubleType)]
    if not doubles:
        return df
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in doubles})
