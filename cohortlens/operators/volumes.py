"""Whole-volume transforms run as Arrow batches (``mapInPandas``) with NumPy.

A volume is a single row of up to millions of cells; turning and cropping it is
cheap in NumPy and needs no shuffle, so each task transforms its own rows.
Only the rows' own arrays are touched: the per-row helpers are a few lines of
index work, and all table work (joins, grouping, scaling) stays in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fixed alignment of brain-mask volumes: crop ranges per axis (inclusive ends),
# then quarter turns as (count, axes) in order.
FIXED_CROP = [(35, 210), (15, 190), (10, 217)]
FIXED_TURNS = [(2, (0, 1)), (3, (1, 2)), (2, (0, 2))]


def to_volume(shape, data) -> np.ndarray:
    shape = [int(s) for s in shape]
    if len(shape) > 3 and shape[-1] == 1:
        shape = shape[:-1]
    return np.asarray(data, dtype=np.float64).reshape(shape)


def plane_centroid(plane: np.ndarray) -> tuple[int, int] | None:
    """Mean row and column of the non-zero cells, truncated; None for an empty plane."""
    rows, cols = np.nonzero(plane)
    if rows.size == 0:
        return None
    return int(rows.sum() // rows.size), int(cols.sum() // cols.size)


def clamp_start(start: int, size: int, dim: int) -> int:
    return max(0, min(start, dim - size))


def centroid_crop_volume(vol: np.ndarray, p: int, h: int, w: int, a: int, b: int) -> np.ndarray | None:
    """Crop axes 1 and 2 to (h, w) around the centroid of plane ``p`` on axis 0,
    starting at (row - a, col - b), each start clamped so the box fits."""
    if vol.ndim != 3 or not (0 <= p < vol.shape[0]):
        return None
    c = plane_centroid(vol[p])
    if c is None:
        return None
    r0 = clamp_start(c[0] - a, h, vol.shape[1])
    c0 = clamp_start(c[1] - b, w, vol.shape[2])
    return vol[:, r0:r0 + h, c0:c0 + w]


def fixed_align_volume(vol: np.ndarray, crop=FIXED_CROP, turns=FIXED_TURNS) -> np.ndarray:
    """Crop each axis to an inclusive range (clamped), then apply the quarter turns."""
    sl = tuple(slice(max(lo, 0), max(min(hi + 1, vol.shape[i]), 0)) for i, (lo, hi) in enumerate(crop))
    out = vol[sl]
    for k, axes in turns:
        out = np.rot90(out, k, axes)
    return out


def align_volume(vol: np.ndarray, first: tuple, second: tuple) -> np.ndarray | None:
    """Bring a brain-mask volume to the masked-volume orientation and size: a turn on
    (0, 1); a centroid crop of axes 1 and 2 (``first`` = plane, h, w, a, b); a turn on
    (0, 2); a centroid crop of axis 2 only (``second`` = plane, w, b); a turn on
    (0, 2); three turns on (0, 1); one turn on (1, 2)."""
    v = np.rot90(vol, 1, (0, 1))
    v = centroid_crop_volume(v, *first)
    if v is None:
        return None
    v = np.rot90(v, 1, (0, 2))
    p, w, b = second
    if not (0 <= p < v.shape[0]):
        return None
    c = plane_centroid(v[p])
    if c is None:
        return None
    c0 = clamp_start(c[1] - b, w, v.shape[2])
    v = v[:, :, c0:c0 + w]
    v = np.rot90(v, 1, (0, 2))
    v = np.rot90(v, 3, (0, 1))
    return np.rot90(v, 1, (1, 2))


def _map_volumes(df: DataFrame, fn, normalize: bool, keys: tuple[str, ...] = ("file_id",)) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            kept, shapes, cells = [], [], []
            for i, (shape, data) in enumerate(zip(b["shape"], b["data"])):
                vol = fn(to_volume(shape, data))
                if vol is None:
                    continue
                flat = np.ascontiguousarray(vol).reshape(-1)
                if normalize:
                    m = flat.max() if flat.size else 0.0
                    flat = flat / m if m else np.full(flat.shape, np.nan)
                kept.append(i)
                shapes.append(np.asarray(vol.shape, dtype=np.int32))
                cells.append(flat)
            yield b[list(keys)].iloc[kept].assign(shape=pd.Series(shapes, dtype=object).to_numpy(), data=pd.Series(cells, dtype=object).to_numpy())

    names = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.select(*keys).schema)
    res = df.select(*keys, "shape", "data").mapInPandas(run, f"{names}, shape array<int>, data array<double>")
    if normalize:
        # NaN marks cells of an all-zero volume: they are null in the result.
        res = res.withColumn("data", F.transform("data", lambda x: F.nanvl(x, F.lit(None).cast("double"))))
    return res


def three_d(arrays: DataFrame) -> DataFrame:
    """Rows whose shape is a volume (rank 3, or rank 4 with a trailing unit axis)."""
    s = F.col("shape")
    return arrays.filter((F.size(s) == 3) | ((F.size(s) == 4) & (F.element_at(s, -1) == 1)))


def centroid_crop(volumes: DataFrame, p: int, h: int, w: int, a: int, b: int) -> DataFrame:
    """Crop each volume around the foreground centroid of plane ``p`` on axis 0."""
    return _map_volumes(three_d(volumes), lambda v: centroid_crop_volume(v, p, h, w, a, b), normalize=False)


def fixed_align(volumes: DataFrame, crop=FIXED_CROP, turns=FIXED_TURNS) -> DataFrame:
    """Fixed crop and turns, then division by each volume's maximum."""
    return _map_volumes(three_d(volumes), lambda v: fixed_align_volume(v, crop, turns), normalize=True)


def align_volumes(volumes: DataFrame, first: tuple, second: tuple, keys: tuple[str, ...] = ("file_id",)) -> DataFrame:
    """Turns and two centroid crops that bring brain masks to the masked-volume frame."""
    return _map_volumes(three_d(volumes), lambda v: align_volume(v, first, second), normalize=False, keys=keys)
