import datetime as dt
import math
import tempfile

import pytest
from pyspark.sql import functions as F

import oracle
from vitalspark.functions.columns import MEASUREMENT_FEATURES
from vitalspark.operators.registry import resolve_model
from vitalspark.plans import monitoring, profiling, scoring
from vitalspark.sources.fingerprint import fingerprint


def test_fingerprint_is_order_free_and_sees_changes(spark, odd):
    df = spark.read.parquet(f"{odd}/measurements.parquet")
    base = fingerprint(df).first()
    assert base.row_count == df.count() and base.changed is None
    shuffled = fingerprint(df.repartition(7).sortWithinPartitions(F.rand(3))).first()
    assert shuffled.fingerprint == base.fingerprint
    assert fingerprint(df, base.fingerprint).first().changed is False
    one = df.limit(1)
    assert fingerprint(df.unionByName(one)).first().fingerprint != base.fingerprint
    changed = df.withColumn("Glucose", F.when(F.col("patient_id") == one.first().patient_id, F.col("Glucose") + 1).otherwise(F.col("Glucose")))
    assert fingerprint(changed).first().fingerprint != base.fingerprint


def test_fingerprint_value_rules(spark):
    # Rows made up for the test.
    schema = "k long, x double"
    fp = lambda rows: fingerprint(spark.createDataFrame(rows, schema)).first().fingerprint
    assert fp([(1, float("nan"))]) == fp([(1, float("nan"))])
    assert fp([(1, -0.0)]) == fp([(1, 0.0)])
    assert fp([(1, None)]) != fp([(1, 0.0)])
    assert fp([(1, 1.0), (2, 2.0)]) == fp([(2, 2.0), (1, 1.0)])
    assert fp([(1, 1.0)]) != fp([(1, 1.0), (1, 1.0)])


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_approx_quartiles_within_rank_error(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    eps = 0.01
    approx = {r.column: r for r in profiling.describe_numeric_approx(spark, root, eps).collect()}
    exact = {r.column: r for r in profiling.describe_numeric(spark, root).collect()}
    assert set(approx) == set(exact)
    meas = spark.read.parquet(f"{root}/measurements.parquet")
    for name, row in approx.items():
        e = exact[name]
        for field in ("count", "min", "max", "n_missing"):
            assert row[field] == e[field]
        assert (row.mean is None and e.mean is None) or row.mean == pytest.approx(e.mean, rel=1e-12)
        values = sorted(
            float(v[0]) for v in meas.select(name).collect() if v[0] is not None and not math.isnan(float(v[0]))
        )
        n = len(values)
        for p, q in ((0.25, row.q25), (0.5, row.median), (0.75, row.q75)):
            if n == 0:
                assert q is None
                continue
            below = sum(1 for v in values if v < q)
            at_or_below = sum(1 for v in values if v <= q)
            assert below <= p * n + eps * n
            assert at_or_below >= p * n - eps * n
        assert row.approx_eps == eps


def test_drift_of_training_data_against_itself_is_zero(spark, sf001):
    from vitalspark.operators import monitoring as mon
    from vitalspark.plans.features import training_set

    ts = training_set(spark, sf001)
    feats = ["BMI", "Glucose", "Insulin"]
    report = {r.feature: r for r in mon.drift_report(ts, ts, feats).collect()}
    assert set(report) == set(feats)
    for r in report.values():
        assert r.psi == pytest.approx(0.0, abs=1e-9)
        assert r.drift is False


def test_drift_report_job_runs(spark, sf001):
    rows = monitoring.drift_report(spark, sf001).collect()
    assert rows and all(r.psi is None or r.psi >= 0 for r in rows)


def test_batch_predict(spark, sf001):
    folder = tempfile.mkdtemp(prefix="batch-")
    when = dt.datetime(2026, 1, 2, 3, 4, 5)
    batch = scoring.batch_predict(spark, sf001, n=50, prediction_time=when, store=folder)
    rows = batch.collect()
    model = resolve_model(spark.read.parquet(f"{sf001}/model_registry.parquet"), "diabetes_classifier")
    assert 1 <= len(rows) <= 50
    assert {r.batch_id for r in rows} == {"20260102_030405"}
    for r in rows:
        z = model.intercept + sum(w * float(r[f]) for f, w in zip(model.feature_names, model.coefficients))
        p = 1 / (1 + math.exp(-z))
        assert r.probability_class_1 == pytest.approx(p, rel=1e-9)
        assert r.probability_class_0 == pytest.approx(1 - p, rel=1e-9)
        assert r.prediction == (1 if p > 0.5 else 0)
        assert r.model_version == model.version_number
    # The chosen patients are the highest ids among those with complete latest values.
    con = oracle.duck(sf001)
    feats = ", ".join(f'"{f}"' for f in model.feature_names)
    complete = " AND ".join(f'"{f}" IS NOT NULL AND NOT isnan("{f}")' for f in model.feature_names)
    want = [
        r[0]
        for r in con.execute(
            f"""
            WITH latest AS (
              SELECT patient_id, {feats} FROM measurements
              WHERE event_timestamp BETWEEN TIMESTAMP '2025-12-30' AND TIMESTAMP '2026-01-01'
              QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY event_timestamp DESC,
                                         created DESC) = 1)
            SELECT patient_id FROM latest WHERE {complete} ORDER BY patient_id DESC LIMIT 50
            """
        ).fetchall()
    ]
    assert sorted(r.patient_id for r in rows) == sorted(want)
    csv = spark.read.option("header", True).csv(f"{folder}/batches/20260102_030405/*/csv")
    assert csv.count() == len(rows)


def test_measurement_features_are_profiled(spark, sf001):
    names = {r.column for r in profiling.describe_numeric(spark, sf001).collect()}
    assert set(MEASUREMENT_FEATURES) <= names
