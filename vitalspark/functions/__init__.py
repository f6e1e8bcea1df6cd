"""Column expressions shared by the operators."""

from vitalspark.functions.columns import (
    MEASUREMENT_FEATURES,
    REQUEST_FEATURES,
    TRAINING_FEATURES,
    all_present,
    clean_nan,
    confidence,
    confidence_band,
    decision_label,
    is_present,
    linear_score,
    logistic,
    nan_to_null,
    numeric_columns,
    version_number,
)

__all__ = [
    "MEASUREMENT_FEATURES",
    "REQUEST_FEATURES",
    "TRAINING_FEATURES",
    "all_present",
    "clean_nan",
    "confidence",
    "confidence_band",
    "decision_label",
    "is_present",
    "linear_score",
    "logistic",
    "nan_to_null",
    "numeric_columns",
    "version_number",
]
