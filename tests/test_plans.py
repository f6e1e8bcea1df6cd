"""Physical-plan checks: the jobs stay in the JVM, partition their windows, read only
the columns they need and let time filters reach the Parquet scan."""

import re

import pytest

from vitalspark.operators.registry import resolve_model
from vitalspark.plans import features, monitoring, profiling, requests


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _jobs(spark, root):
    registry = spark.read.parquet(f"{root}/model_registry.parquet")
    return {
        "point_in_time_join": features.point_in_time_join(spark, root),
        "training_set": features.training_set(spark, root),
        "latest_per_patient": features.latest_per_patient(spark, root),
        "features_as_of": features.features_as_of(spark, root),
        "profile": profiling.profile_measurements(spark, root),
        "positive_rate_by_batch": monitoring.positive_rate_by_batch(spark, root),
        "score_requests": requests.score_requests(
            spark.read.parquet(f"{root}/score_requests.parquet"), registry
        ),
    }


@pytest.fixture(scope="module")
def plans(spark, sf001):
    return {name: _plan(df) for name, df in _jobs(spark, sf001).items()}


def test_no_python_in_any_plan(plans):
    for name, plan in plans.items():
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_every_window_is_partitioned(plans):
    # A window with no partition columns would pull the whole input into one task.
    found = 0
    for name, plan in plans.items():
        for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
            found += 1
            assert spec.strip(), f"{name} has an unpartitioned window"
    assert found > 0


def test_time_range_reaches_the_scan(spark, sf001):
    plan = _plan(features.latest_per_patient(spark, sf001))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)", plan)
    assert any("GreaterThanOrEqual(event_timestamp" in p for p in pushed)


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(monitoring.positive_rate_by_batch(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<(.*?)>", plan)
    assert schemas and all("probability_class_0" not in s and "Insulin" not in s for s in schemas)


def test_scoring_has_no_per_row_model_lookup(spark, sf001):
    registry = spark.read.parquet(f"{sf001}/model_registry.parquet")
    model = resolve_model(registry, "diabetes_classifier")
    plan = _plan(requests.score_requests(spark.read.parquet(f"{sf001}/score_requests.parquet"), registry))
    # Coefficients travel with the plan as literals; the registry is read only to resolve
    # the version, never joined to the requests.
    assert "model_registry" not in plan
    assert str(model.coefficients[0])[:6] in plan
