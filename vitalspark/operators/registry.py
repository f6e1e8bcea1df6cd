"""Model registry: resolve a model version and carry its coefficients into plans.

The registry is a small table (one row per registered version). Resolving a version
collects one row -- its feature names, coefficients and intercept -- to the driver;
the scoring expression built from it is plain arithmetic that travels with the plan,
so scoring needs no broadcast, join or Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.columns import linear_score, logistic, version_number


@dataclass(frozen=True)
class RegisteredModel:
    name: str
    version: str
    feature_names: tuple[str, ...]
    coefficients: tuple[float, ...] | None
    intercept: float | None

    @property
    def version_number(self) -> int:
        return int(self.version.strip())

    def require_coefficients(self) -> None:
        if self.coefficients is None or self.intercept is None:
            raise ValueError(
                f"model {self.name} version {self.version} has no coefficients (a failed run)"
            )
        if len(self.coefficients) != len(self.feature_names):
            raise ValueError(
                f"model {self.name} version {self.version}: "
                f"{len(self.coefficients)} coefficients for {len(self.feature_names)} features"
            )

    def z(self) -> Column:
        """``intercept + sum(coefficient * feature)`` over the model's columns."""
        self.require_coefficients()
        return linear_score(list(zip(self.feature_names, self.coefficients)), self.intercept)

    def probability(self) -> Column:
        """Class-1 probability ``1 / (1 + exp(-z))``."""
        return logistic(self.z())


def latest_versions(registry: DataFrame, pinned: str | None = None) -> DataFrame:
    """One row per model name: its greatest version as a number, or the pinned one.

    Versions are text; they compare as whole numbers, so ``"12"`` beats ``"9"``.
    A model without the pinned version is an error, raised when the result is
    collected by :func:`resolve_model` or checked by :func:`check_pinned`.
    """
    reg = registry.select(
        "model_name", "version", version_number(F.col("version")).alias("version_number")
    ).where(F.col("version_number").isNotNull())
    if pinned is not None:
        want = int(str(pinned).strip())
        return (
            reg.where(F.col("version_number") == F.lit(want))
            .groupBy("model_name")
            .agg(F.min("version").alias("version"), F.first("version_number").alias("version_number"))
        )
    return reg.groupBy("model_name").agg(
        F.max_by("version", "version_number").alias("version"),
        F.max("version_number").alias("version_number"),
    )


def check_pinned(registry: DataFrame, pinned: str) -> None:
    """Fail when some model name lacks the pinned version."""
    want = int(str(pinned).strip())
    missing = (
        registry.groupBy("model_name")
        .agg(F.max((version_number(F.col("version")) == F.lit(want)).cast("int")).alias("has"))
        .where(F.coalesce(F.col("has"), F.lit(0)) == 0)
        .select("model_name")
        .collect()
    )
    if missing:
        names = ", ".join(sorted(r[0] for r in missing))
        raise LookupError(f"version {pinned} is not registered for: {names}")


def resolve_model(
    registry: DataFrame, name: str = "diabetes_classifier", version: str | int | None = None
) -> RegisteredModel:
    """The highest numeric version of ``name``, or the pinned ``version``."""
    rows = registry.where(F.col("model_name") == F.lit(name)).select(
        "model_name",
        "version",
        version_number(F.col("version")).alias("_n"),
        "feature_names",
        "coefficients",
        "intercept",
    ).where(F.col("_n").isNotNull())
    if version is not None:
        rows = rows.where(F.col("_n") == F.lit(int(str(version).strip())))
    top = rows.orderBy(F.col("_n").desc()).limit(1).collect()
    if not top:
        what = f"version {version} of " if version is not None else ""
        raise LookupError(f"no {what}model {name} is registered")
    r = top[0]
    return RegisteredModel(
        r.model_name,
        r.version,
        tuple(r.feature_names or ()),
        tuple(float(x) for x in r.coefficients) if r.coefficients is not None else None,
        float(r.intercept) if r.intercept is not None else None,
    )


def model_feature_list(
    registry: DataFrame | None, name: str = "diabetes_classifier", version: str | int | None = None
) -> list[str] | None:
    if registry is None:
        return None
    return list(resolve_model(registry, name, version).feature_names)


def align_features(df: DataFrame, feature_names: Sequence[str] | None, exclude: Sequence[str] = ()) -> DataFrame:
    """Select the model's features in the model's order, values unchanged.

    Without a feature list, every column but ``exclude`` is taken, sorted by name in
    binary order. Names match exactly, case included; a listed feature the table lacks
    is an error naming all the missing features, sorted.
    """
    present = list(df.columns)
    if feature_names is None:
        skip = set(exclude)
        ordered = sorted((c for c in present if c not in skip), key=lambda s: s.encode("utf-8"))
    else:
        ordered = list(feature_names)
        missing = sorted({c for c in ordered if c not in present}, key=lambda s: s.encode("utf-8"))
        if missing:
            raise KeyError("missing features: " + ", ".join(missing))
    return df.select(*[F.col(f"`{c}`") for c in ordered])
