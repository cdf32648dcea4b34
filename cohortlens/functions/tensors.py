"""Array expressions over tensor rows ``(shape array<int>, data array<...>)``, row-major.

These stay inside the JVM (higher-order functions on arrays), so planes are
cropped, turned, sliced and expanded without leaving Spark's executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def dim(shape, i: int) -> Column:
    return F.get(_c(shape), i)


def cells(shape) -> Column:
    """Number of cells of a shape (product of its entries)."""
    return F.aggregate(_c(shape), F.lit(1).cast("long"), lambda a, x: a * x)


def gather(data, n, index) -> Column:
    """``[data[index(p)] for p in 0..n-1]`` with a zero-based index function."""
    n = _c(n)
    # sequence(0, -1) counts down, so an empty result is cut out with slice.
    seq = F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0)))
    return F.slice(F.transform(seq, lambda p: F.get(_c(data), index(p))), 1, n)


def as_double(data) -> Column:
    return _c(data).cast("array<double>")


def drop_unit_tail(shape) -> Column:
    """The shape without a trailing dimension of size 1 (rank-4 volumes become rank 3)."""
    s = _c(shape)
    return F.when((F.size(s) > 3) & (F.element_at(s, -1) == 1), F.slice(s, 1, F.size(s) - 1)).otherwise(s)


def slice_plane(shape, data, axis: int, m) -> tuple[Column, Column]:
    """Plane ``m`` of a 3-D volume along ``axis``: (2-D shape, row-major cells) of the
    other two axes in their original order."""
    d0, d1, d2 = dim(shape, 0), dim(shape, 1), dim(shape, 2)
    m = _c(m)
    if axis == 0:
        out = F.array(d1, d2)
        vals = F.slice(_c(data), m * d1 * d2 + 1, d1 * d2)
    elif axis == 1:
        out = F.array(d0, d2)
        vals = gather(data, d0 * d2, lambda p: F.floor(p / d2).cast("int") * d1 * d2 + m * d2 + p % d2)
    elif axis == 2:
        out = F.array(d0, d1)
        vals = gather(data, d0 * d1, lambda p: p * d2 + m)
    else:
        raise ValueError("axis must be 0, 1 or 2")
    return out, vals


def crop_box(shape, data, x_min: int, x_max: int, y_min: int, y_max: int) -> tuple[Column, Column]:
    """Half-open box [y_min, y_max) x [x_min, x_max) of a 2-D plane (x is the column),
    clamped to the plane; an empty intersection gives shape [0, 0]."""
    h, w = dim(shape, 0), dim(shape, 1)
    y0, x0 = F.greatest(F.lit(y_min), F.lit(0)), F.greatest(F.lit(x_min), F.lit(0))
    hh = F.greatest(F.least(F.lit(y_max), h) - y0, F.lit(0))
    ww = F.greatest(F.least(F.lit(x_max), w) - x0, F.lit(0))
    hh = F.when(ww == 0, F.lit(0)).otherwise(hh)
    ww = F.when(hh == 0, F.lit(0)).otherwise(ww)
    step = F.greatest(ww, F.lit(1))
    vals = gather(data, hh * ww, lambda p: (y0 + F.floor(p / step).cast("int")) * w + x0 + p % step)
    return F.array(hh, ww), vals


def rotate_plane(shape, data, k: int) -> tuple[Column, Column]:
    """``k`` quarter turns of a 2-D plane; one turn maps out[i, j] = in[j, W - 1 - i]."""
    k = k % 4
    h, w = dim(shape, 0), dim(shape, 1)
    if k == 0:
        return _c(shape), _c(data)
    if k == 2:
        return F.array(h, w), gather(data, h * w, lambda p: (h - 1 - F.floor(p / w).cast("int")) * w + (w - 1 - p % w))
    if k == 1:
        # out has shape [W, H]; out[i, j] = in[j, W - 1 - i]
        return F.array(w, h), gather(data, h * w, lambda p: (p % h) * w + (w - 1 - F.floor(p / h).cast("int")))
    # k == 3: out[i, j] = in[H - 1 - j, i]
    return F.array(w, h), gather(data, h * w, lambda p: (h - 1 - p % h) * w + F.floor(p / h).cast("int"))


def repeat_channels(shape, data, c: int = 3) -> tuple[Column, Column]:
    """Grey plane [H, W] to [H, W, c] with every channel equal to the cell."""
    return F.concat(_c(shape), F.array(F.lit(c))), F.flatten(F.transform(_c(data), lambda v: F.array_repeat(v, c)))


def class_masks(shape, data, classes: int = 3) -> tuple[Column, Column]:
    """Labelled plane [H, W] to [H, W, classes]: channel k-1 is 1 where the cell is k."""
    def chans(v):
        return F.array(*[(v == k).cast("int") for k in range(1, classes + 1)])

    return F.concat(_c(shape), F.array(F.lit(classes))), F.flatten(F.transform(_c(data), chans))


def foreground_centroid(shape, data) -> tuple[Column, Column, Column]:
    """(cells, row, col): count of non-zero cells and their mean row and column index,
    truncated toward zero; row and col are null for an empty plane."""
    w = dim(shape, 1)
    n = F.size(_c(data))
    pos = F.filter(F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))), lambda p: F.get(_c(data), p) != 0)
    k = F.size(pos)
    sr = F.aggregate(pos, F.lit(0).cast("long"), lambda a, p: a + F.floor(p / w).cast("long"))
    sc = F.aggregate(pos, F.lit(0).cast("long"), lambda a, p: a + (p % w).cast("long"))
    row = F.when(k > 0, F.floor(sr / k).cast("int"))
    col = F.when(k > 0, F.floor(sc / k).cast("int"))
    return k.cast("bigint"), row, col


def scale_cells(data, divisor) -> Column:
    """Every cell divided by ``divisor`` (null cells when it is 0 or null)."""
    return F.transform(_c(data), lambda x: F.try_divide(x.cast("double"), _c(divisor).cast("double")))


def scale_by_max(data) -> Column:
    """Every cell divided by the array's own maximum (null cells when it is 0 or null).

    The maximum is the accumulator of one ``aggregate`` and the division happens in
    its finish step, so it is computed once per array; an ``array_max`` written inside
    a per-cell lambda would be recomputed for every cell.
    """
    d = as_double(data)
    return F.aggregate(
        d,
        F.lit(None).cast("double"),
        lambda acc, x: F.greatest(acc, x),
        lambda mx: F.transform(d, lambda x: F.try_divide(x, mx)),
    )


def median(data) -> Column:
    """Middle value of the sorted cells, or the mean of the two middle values."""
    s = F.sort_array(as_double(data))
    n = F.size(_c(data))
    lo = F.get(s, F.floor((n - 1) / 2).cast("int"))
    hi = F.get(s, F.floor(n / 2).cast("int"))
    return F.when(n > 0, (lo + hi) / 2)


def mean(data) -> Column:
    n = F.size(_c(data))
    total = F.aggregate(as_double(data), F.lit(0.0), lambda a, x: a + x)
    return F.when(n > 0, total / n)
