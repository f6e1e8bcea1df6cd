"""Feature views, predictions against later diagnoses, and all model versions side by side."""

import datetime as dt

import pytest

import oracle
from vitalspark.operators.asof import TimedRows, match_in_time
from vitalspark.plans import evaluation, features

T0 = dt.datetime(2025, 3, 1, 12)
HOUR = dt.timedelta(hours=1)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "module,name",
    [(features, "retrieve_declared_views"), (evaluation, "evaluate_live_predictions"), (evaluation, "backtest_model_versions")],
    ids=lambda x: x if isinstance(x, str) else "",
)
def test_job_matches_sql(spark, data_dir, which, module, name):
    root = f"{data_dir}/{which}"
    found = getattr(module, name)(spark, root)
    oracle.assert_same(found, oracle.duck(root), getattr(module, name.upper() + "_SQL"))


def test_first_later_row_of_a_hot_key(spark):
    """One patient holds nearly all rows; matches may lie many buckets ahead."""
    spine = spark.range(3000).selectExpr("if(id % 100 = 0, id, 1) as k", "timestamp_ntz'2025-03-01' + make_dt_interval(0, id) as t")
    later = spark.createDataFrame(
        [(1, dt.datetime(2025, 3, 1), 7), (1, dt.datetime(2025, 3, 2), 1), (1, dt.datetime(2025, 3, 2), 2), (1, dt.datetime(2025, 6, 20, 1), 3)],
        "k long, t timestamp_ntz, x long",
    )
    found = match_in_time(spine, [TimedRows(later, "t", {"x": "x"}, None)], ["k"], "t", after=True)
    got = {(r.k, r.t): r.x for r in found.collect()}
    for r in spine.collect():
        want = None if r.k != 1 else 2 if r.t < dt.datetime(2025, 3, 2) else 3 if r.t < dt.datetime(2025, 6, 20, 1) else None
        assert got[r.k, r.t] == want
    assert found.count() == 3000


def test_views_do_not_change_each_other(spark, odd):
    all_views = features.retrieve_declared_views(spark, odd)
    alone = features.retrieve_declared_views(spark, odd, wanted=["predictors:BMI"])
    assert oracle.rows_of_spark(alone) == oracle.rows_of_spark(all_views.select(*alone.columns))
    plans = features.retrieve_declared_views(spark, odd), features.retrieve_declared_views(spark, odd, wanted=["predictors:BMI"])
    shuffles = [df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(") for df in plans]
    assert shuffles[0] == shuffles[1]


@pytest.mark.parametrize("name", ["nothing:BMI", "predictors:nothing"])
def test_undeclared_names_are_errors(spark, odd, name):
    with pytest.raises(LookupError, match="nothing"):
        features.retrieve_declared_views(spark, odd, wanted=["predictors:BMI", name])
