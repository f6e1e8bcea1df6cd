import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

import request_rules as rules
from vitalspark.functions.columns import REQUEST_FEATURES
from vitalspark.operators import validation as val
from vitalspark.operators.registry import resolve_model
from vitalspark.plans import requests

# Request bodies made up for the test, one per rule of the checks.
BODIES = [
    '{"Glucose": 111, "BMI": 27.4, "DiabetesPedigreeFunction": 0.41, "Insulin": 62, "SkinThickness": 19}',
    "{}",
    "null",
    "[1, 2, 3]",
    "",
    "   ",
    "not json",
    '{"Glucose": NaN, "BMI": 30.1}',
    '{"Glucose": 131, "BMI": 29.8,',
    '{"BMI": 29.8, "DiabetesPedigreeFunction": 0.45, "Insulin": 70, "SkinThickness": 0}',
    '{"Glucose": null, "BMI": 29.8, "DiabetesPedigreeFunction": 0.45, "Insulin": 70, "SkinThickness": 0}',
    '{"Glucose": "131", "BMI": 29.8, "DiabetesPedigreeFunction": 0.45, "Insulin": 70, "SkinThickness": 0}',
    '{"Glucose": -5, "BMI": 29.8, "DiabetesPedigreeFunction": 0.45, "Insulin": 70, "SkinThickness": 0}',
    '{"Glucose": true, "BMI": false, "DiabetesPedigreeFunction": 0.45, "Insulin": 70, "SkinThickness": 0}',
    '{"Glucose": [1], "BMI": {"a": 1}, "DiabetesPedigreeFunction": 0.45, "Insulin": 70, "SkinThickness": 0}',
    '{"Glucose": 1e308, "BMI": 29.8, "DiabetesPedigreeFunction": 0.45, "Insulin": 70, "SkinThickness": 0}',
    '{"glucose": 1, "Glucose ": 2, "BMI": 3, "DiabetesPedigreeFunction": 0.45, "Insulin": 70, "SkinThickness": 0, "x": 1}',
    '{"Gluc\\u006fse": 150, "BMI": 29.8, "DiabetesPedigreeFunction": 0.45, "Insulin": 70, "SkinThickness": 0}',
    "0",
    "false",
    '""',
    '"text"',
    "12",
    '{"instances": []}',
    '{"instances": {"a": 1}}',
    '{"instances": 5}',
    '{"items": []}',
    '{"instances": [{"Glucose": 1, "BMI": 2, "DiabetesPedigreeFunction": 3, "Insulin": 4, "SkinThickness": 5}, '
    '{"Glucose": 1}, 7, {"Glucose": 100, "BMI": 30, "DiabetesPedigreeFunction": 0.5, "Insulin": 80, "SkinThickness": 20}]}',
    json.dumps({"instances": [{"Glucose": 1}] * 1001}),
    json.dumps({"instances": [{"Glucose": 1}] * 1000}),
    '{\n  "Glucose": 120,\n  "BMI": 25.5,\n  "DiabetesPedigreeFunction": 0.3,\n  "Insulin": 10,\n  "SkinThickness": 20\n}',
]


@pytest.fixture(scope="module")
def made_up(spark):
    return spark.createDataFrame(list(enumerate(BODIES)), "request_id long, body string")


def _tables(spark, data_dir):
    out = []
    for which in ("sf0.01", "odd"):
        df = spark.read.parquet(f"{data_dir}/{which}/score_requests.parquet")
        out.append((which, df))
    return out


def _model(spark, data_dir):
    return resolve_model(spark.read.parquet(f"{data_dir}/sf0.01/model_registry.parquet"))


def test_strict_rules(spark, data_dir, made_up):
    feats = list(_model(spark, data_dir).feature_names)
    for _, df in [("made_up", made_up), *_tables(spark, data_dir)]:
        got = Counter(
            (r.request_id, r.valid, r.error, tuple(r.extra_keys) if r.extra_keys is not None else None)
            for r in val.validate_strict(df, feats).collect()
        )
        want = Counter()
        for r in df.collect():
            v = rules.parse(r.body)
            e = rules.strict_error(v, feats)
            x = rules.extra_keys(v, feats)
            want[(r.request_id, e is None, e, tuple(x) if x is not None else None)] += 1
        assert got == want


def test_typed_rules(spark, data_dir, made_up):
    for _, df in [("made_up", made_up), *_tables(spark, data_dir)]:
        got = Counter((r.request_id, r.valid, tuple(r.violations)) for r in val.validate_typed(df, REQUEST_FEATURES).collect())
        want = Counter()
        for r in df.collect():
            viol = rules.typed_violations(rules.parse(r.body), REQUEST_FEATURES)
            want[(r.request_id, not viol, tuple(viol))] += 1
        assert got == want


def test_explode_rules(spark, data_dir, made_up):
    for _, df in [("made_up", made_up), *_tables(spark, data_dir)]:
        got = Counter(
            (r.request_id, r.instance_index, _canon(json.loads(r.instance)) if r.instance else None, r.error)
            for r in val.explode_instances(df, 1000).collect()
        )
        want = Counter()
        for r in df.collect():
            v = rules.parse(r.body)
            err = rules.envelope_error(v, 1000)
            if err:
                want[(r.request_id, None, None, err)] += 1
            else:
                for i, e in enumerate(v["instances"]):
                    want[(r.request_id, i, _canon(e), None)] += 1
        assert got == want


def _canon(value):
    """JSON text that is equal for equal parsed values (39 and 39.0 alike)."""

    def norm(v):
        if isinstance(v, float) and v.is_integer():
            return int(v)
        if isinstance(v, dict):
            return {k: norm(x) for k, x in v.items()}
        if isinstance(v, list):
            return [norm(x) for x in v]
        return v

    return json.dumps(norm(value), sort_keys=True)


def _close(a, b):
    if a is None or b is None:
        return a is b
    return abs(a - b) <= 1.1e-4


def test_scoring_rules(spark, data_dir, made_up):
    model = _model(spark, data_dir)
    registry = spark.read.parquet(f"{data_dir}/sf0.01/model_registry.parquet")
    for _, df in [("made_up", made_up), *_tables(spark, data_dir)]:
        got = sorted(
            (tuple(r) for r in requests.score_requests(df, registry).collect()),
            key=lambda t: (t[0], -1 if t[1] is None else t[1]),
        )
        want = []
        seen = set()
        for r in df.collect():
            if r.request_id in seen:
                continue
            seen.add(r.request_id)
            want += rules.score_request(
                r.request_id, r.body, model.feature_names, model.coefficients, model.intercept, model.version_number
            )
        want.sort(key=lambda t: (t[0], -1 if t[1] is None else t[1]))
        assert len(got) == len(want)
        for g, w in zip(got, want):
            assert (g[0], g[1], g[3], g[5], g[6]) == (w[0], w[1], w[3], w[5], w[6])
            assert _close(g[2], w[2]) and _close(g[4], w[4])


def test_records_rules(spark, data_dir, made_up):
    for _, df in [("made_up", made_up), *_tables(spark, data_dir)]:
        got = Counter(
            (r.request_id, r.record_index, _canon(json.loads(r.record)) if r.record is not None else None, r.parse_error)
            for r in val.read_records(df).collect()
        )
        want = Counter(
            (rid, i, _canon(v) if not err else None, err)
            for r in df.collect()
            for rid, i, v, err in rules.records(r.request_id, r.body)
        )
        assert got == want


def test_summary_counts(spark, sf001):
    summary = requests.request_summary(spark, sf001)
    bad = summary.where("n_scored + n_errors < n_instances or (n_scored = 0 and share_diabetes is not null)")
    assert bad.count() == 0
    assert summary.count() == spark.read.parquet(f"{sf001}/score_requests.parquet").select("request_id").distinct().count()


def test_long_digits_in_strings_stay_whole(spark):
    # bodies made up for the test
    long = "7" * 1500
    values = [{long + "1": long + "2", 'a\\"' + long: "\\"}, {"n": '"' + long + "\\\\"}]
    bodies = [json.dumps(v) for v in values] + ['{"s": "\\"' + long + '", "x": 0.' + "3" * 1500 + "}"]
    df = spark.createDataFrame(list(enumerate(bodies)), "request_id long, body string")
    got = {r.request_id: json.loads(r.record) for r in val.read_records(df).collect()}
    assert got == {0: values[0], 1: values[1], 2: {"s": '"' + long, "x": 1 / 3}}


@pytest.mark.parametrize(
    "number,value",
    [
        ("1" + "0" * 1200 + "e-1199", 10.0), ("0." + "0" * 1200 + "25e1202", 25.0), ("-" + "7" * 1500 + "E-1499", -7.777777777777778),
        ("0" + "." + "0" * 1500 + "e5", 0.0), ("5" * 1100 + "e-" + "9" * 30, 0.0), ("3" + "0" * 450 + ".5e-450", 3.0),
    ],
)
def test_numbers_of_any_length_with_an_exponent(spark, number, value):
    body = f'{{"{"8" * 500}e5": "{"9" * 500}e-500", "x": [{number}, 12]}}'
    df = spark.createDataFrame([(body,)], "body string").select(val.parse(F.col("body")).alias("v"))
    found = df.selectExpr("variant_get(v, '$.x[0]', 'double')", "variant_get(v, '$.x[1]', 'int')", f"variant_get(v, '$.{'8' * 500}e5', 'string')").first()
    assert found[0] == pytest.approx(value)
    assert found[1:] == (12, "9" * 500 + "e-500")
