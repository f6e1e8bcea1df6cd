"""Column expressions shared by the operators.

Everything here builds a ``Column`` from built-in Spark SQL functions, so it stays
inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Feature names of the screening data, in the order of the intake files' header.
MEASUREMENT_FEATURES = [
    "Pregnancies",
    "Glucose",
    "BloodPressure",
    "SkinThickness",
    "Insulin",
    "BMI",
    "DiabetesPedigreeFunction",
    "Age",
]

# Features a scoring request carries, in the order the typed check reports them.
REQUEST_FEATURES = ["Glucose", "BMI", "DiabetesPedigreeFunction", "Insulin", "SkinThickness"]

# Features retrieved for the training set, in the order the training view lists them.
TRAINING_FEATURES = ["DiabetesPedigreeFunction", "BMI", "SkinThickness", "Insulin", "Glucose"]


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def nan_to_null(c: str | Column) -> Column:
    """NULL where the value is NaN; the missing-value rule treats both alike."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def clean_nan(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace NaN by NULL in the floating-point columns (all of them by default)."""
    names = set(columns) if columns is not None else None
    exprs = []
    for field in df.schema.fields:
        if is_floating(field.dataType) and (names is None or field.name in names):
            exprs.append(nan_to_null(field.name).alias(field.name))
        else:
            exprs.append(F.col(field.name))
    return df.select(*exprs)


def is_present(df: DataFrame, name: str) -> Column:
    """True when the value is neither NULL nor, for floating columns, NaN."""
    c = F.col(name)
    if is_floating(df.schema[name].dataType):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def all_present(df: DataFrame, names: Sequence[str]) -> Column:
    cond = F.lit(True)
    for n in names:
        cond = cond & is_present(df, n)
    return cond


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Names of the numeric columns, in table order, less ``exclude``."""
    skip = set(exclude)
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.NumericType) and f.name not in skip
    ]


def linear_score(weights: dict[str, float] | Sequence[tuple[str, float]], intercept: float) -> Column:
    """``intercept + sum(weight * feature)`` as one expression."""
    items = weights.items() if isinstance(weights, dict) else weights
    z = F.lit(float(intercept))
    for name, w in items:
        z = z + F.lit(float(w)) * F.col(name).cast("double")
    return z


def logistic(z: Column) -> Column:
    """``1 / (1 + exp(-z))``; tends to 0 or 1 for huge ``|z|`` instead of failing."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def decision_label(p: Column) -> Column:
    """Reported label of a class-1 probability: diabetes from 0.5 up (inclusive)."""
    return F.when(p >= 0.5, F.lit("diabetes")).otherwise(F.lit("no_diabetes"))


def confidence(p: Column) -> Column:
    """Probability of the reported label, rounded to 4 decimals."""
    return F.round(F.when(p >= 0.5, p).otherwise(F.lit(1.0) - p), 4)


def confidence_band(rounded_confidence: Column) -> Column:
    """high above 0.8, medium above 0.6, else low (bounds exclusive)."""
    return (
        F.when(rounded_confidence > 0.8, F.lit("high"))
        .when(rounded_confidence > 0.6, F.lit("medium"))
        .otherwise(F.lit("low"))
    )


def version_number(version: Column) -> Column:
    """A registry version text as a whole number (``"12"`` beats ``"9"``)."""
    return F.trim(version).try_cast("bigint")


def typed_lit(value, dtype: T.DataType | None = None) -> Column:
    """A literal of ``dtype`` that does not depend on the driver's time zone.

    Naive ``datetime`` values become zone-less timestamps from their ISO text, so a
    literal compared with a ``timestamp_ntz`` column means the same wall-clock time on
    every machine.
    """
    import datetime as _dt

    if isinstance(value, _dt.datetime):
        target = dtype if dtype is not None else T.TimestampNTZType()
        text = value.replace(tzinfo=None).isoformat(sep=" ") if value.tzinfo is None else value.isoformat()
        return F.lit(text).cast(target)
    if dtype is None:
        return F.lit(value)
    return F.lit(value).cast(dtype)
