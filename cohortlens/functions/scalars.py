"""Scalar cleaning and labelling rules as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Censor tokens of the fluid biomarker assays: readings below or above the
# measurable range, which carry no numeric value.
CENSOR_TOKENS = {
    "abeta": ["<200", ">1700"],
    "tau": ["<80", ">1300"],
    "ptau": ["<8", ">120"],
}

# A plain decimal number, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Clinical dementia rating to diagnosis group.
CDR_GROUPS = [(0.0, "CN"), (0.5, "MCI"), (1.0, "AD"), (2.0, "AD")]


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_sex(c) -> Column:
    """Trimmed, case-folded sex: m or male gives M, f or female gives F, else null."""
    v = F.lower(F.trim(col_(c)))
    return F.when(v.isin("m", "male"), F.lit("M")).when(v.isin("f", "female"), F.lit("F"))


def to_number(c) -> Column:
    """Numeric value of a trimmed string, null when it is empty or not a plain number."""
    v = F.trim(col_(c))
    return F.when(v.rlike(NUMBER_PATTERN), v.try_cast("double"))


def censored_to_null(c, tokens: list[str]) -> Column:
    """Numeric value of a biomarker string; censor tokens become null."""
    v = F.trim(col_(c))
    return F.when(~v.isin(tokens), to_number(v))


def cdr_group(c) -> Column:
    """Recode a clinical dementia rating to CN, MCI or AD; other values give null."""
    expr = None
    for value, name in CDR_GROUPS:
        cond = col_(c) == F.lit(value)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def indicator(c, value) -> Column:
    """1 when the column equals ``value`` (exactly), else 0; null gives 0."""
    return F.coalesce((col_(c) == F.lit(value)).cast("int"), F.lit(0))


def in_set_label(c, values: list[str]) -> Column:
    """1 when the column is exactly one of ``values``, else 0 (null included)."""
    return F.coalesce(col_(c).isin(values).cast("int"), F.lit(0))


def threshold_class(p) -> Column:
    """Class at 0.5 with half-to-even rounding: exactly 0.5 is class 0; null stays null."""
    return (col_(p) > F.lit(0.5)).cast("int")


def safe_ratio(num, den) -> Column:
    """num / den as double, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(col_(num).cast("double"), col_(den).cast("double")), F.lit(0.0))


def ratio_or_null(num, den) -> Column:
    """num / den as double, null when the denominator is 0 or null."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def recode(c, mapping: dict) -> Column:
    """Replace values found in ``mapping``; every other value (null included) is kept.

    For instance ``{0: "CN", 1: "AD"}`` turns a 0/1 label into group names. Mapped
    values must share one type with the kept ones; cast the column first if needed.
    """
    src = col_(c)
    expr = None
    for value, new in mapping.items():
        cond = src == F.lit(value)
        expr = F.when(cond, F.lit(new)) if expr is None else expr.when(cond, F.lit(new))
    return src if expr is None else expr.otherwise(src)


def one_hot_decode(columns: list[tuple[str, str]]) -> Column:
    """The name of the first set indicator among ``(column, name)`` pairs, in order;
    null when none is set (a null indicator counts as not set)."""
    expr = None
    for c, name in columns:
        cond = F.coalesce(col_(c) == F.lit(1), F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def one_row(stats: DataFrame) -> Column:
    """The single row of an aggregate as a struct constant for other plans.

    It is a scalar subquery: Spark computes the aggregate once and attaches the
    value to every row of the outer plan, with no join. Read fields with
    ``one_row(stats)["name"]``. Every place the subquery is written is planned
    on its own, so use it where the value is referenced once; for many fitted
    parameters use ``fitted_constants``.
    """
    return stats.select(F.struct(*[F.col(c) for c in stats.columns]).alias("_row")).scalar()


def fitted_values(stats: DataFrame) -> dict:
    """The single row of an aggregate of fitted parameters (counts, moments, ranges),
    computed once, as Python values by name.

    The row has one value per parameter, so it is bounded by the number of columns,
    not by the data.
    """
    row = stats.first()
    return {name: None if row is None else row[name] for name in stats.columns}


def fitted_constants(stats: DataFrame) -> dict[str, Column]:
    """``fitted_values`` as literal columns of their own types; the input is scanned
    once however often the values are used."""
    values = fitted_values(stats)
    return {f.name: F.lit(values[f.name]).cast(f.dataType) for f in stats.schema.fields}
