import datetime as dt

import pytest
from pyspark.sql import Row

import oracle
from vitalspark.operators.asof import point_in_time_join
from vitalspark.operators.latest import latest_per_key, merge_latest
from vitalspark.plans import features

FEATURE_QUERIES = [
    "point_in_time_join",
    "point_in_time_join_pushes",
    "features_as_of",
    "latest_per_patient",
    "materialize_latest_values",
    "lookup_latest",
    "retrieve_feature_service",
    "build_training_set",
    "derive_request_features",
    "top_complete_patients",
]


@pytest.mark.parametrize("name", FEATURE_QUERIES)
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_feature_query_matches_sql(spark, data_dir, name, which):
    root = f"{data_dir}/{which}"
    df = getattr(features, name)(spark, root)
    oracle.assert_same(df, oracle.duck(root), getattr(features, name.upper() + "_SQL"))


T0 = dt.datetime(2025, 1, 10, 12, 0, 0)


def _spine(spark, rows):
    return spark.createDataFrame(rows, "k long, t timestamp_ntz, tag string")


def _feats(spark, rows):
    return spark.createDataFrame(rows, "k long, t timestamp_ntz, created timestamp_ntz, x long, y double")


def _join(spark, spine, feats, ttl=dt.timedelta(days=2), bucket=None):
    return point_in_time_join(
        spine, feats, ["k"], "t", "t", ["x", "y"], ttl,
        tiebreak=["created"], feature_time_alias="ft", bucket=bucket,
    )


def test_ttl_edges_and_leakage(spark):
    us = dt.timedelta(microseconds=1)
    ttl = dt.timedelta(days=2)
    spine = _spine(spark, [
        (1, T0, "exact_ttl"),
        (2, T0, "past_ttl"),
        (3, T0, "future_only"),
        (4, T0, "equal_time"),
        (None, T0, "null_key"),
        (9, T0, "unknown"),
        (5, None, "null_time"),
    ])
    feats = _feats(spark, [
        (1, T0 - ttl, T0, 1, 1.0),
        (2, T0 - ttl - us, T0, 2, 2.0),
        (3, T0 + us, T0, 3, 3.0),
        (4, T0, T0, 4, 4.0),
        (None, T0, T0, 5, 5.0),
    ])
    for bucket in (None, dt.timedelta(hours=5), dt.timedelta(days=7)):
        got = {r.tag: (r.ft, r.x) for r in _join(spark, spine, feats, ttl, bucket).collect()}
        assert got["exact_ttl"] == (T0 - ttl, 1)
        assert got["past_ttl"] == (None, None)
        assert got["future_only"] == (None, None)
        assert got["equal_time"] == (T0, 4)
        assert got["null_key"] == (None, None)
        assert got["unknown"] == (None, None)
        assert got["null_time"] == (None, None)


def test_newest_row_taken_whole_and_ties(spark):
    spine = _spine(spark, [(1, T0, "a"), (1, T0, "a"), (2, T0, "b")])
    feats = _feats(spark, [
        (1, T0 - dt.timedelta(hours=3), T0, 10, 1.5),
        (1, T0 - dt.timedelta(hours=1), T0, None, float("nan")),  # newest row has gaps
        (2, T0 - dt.timedelta(hours=1), T0, 20, 2.0),
        (2, T0 - dt.timedelta(hours=1), T0 + dt.timedelta(seconds=1), 21, 2.1),  # correction
    ])
    rows = _join(spark, spine, feats).collect()
    assert len(rows) == 3
    a = [r for r in rows if r.tag == "a"]
    assert all(r.x is None and r.y is None for r in a)
    (b,) = [r for r in rows if r.tag == "b"]
    assert (b.x, b.y) == (21, 2.1)


def test_bucket_width_does_not_change_result(spark, sf001):
    base = features.point_in_time_join(spark, sf001)
    narrow = features.point_in_time_join(spark, sf001, bucket=dt.timedelta(hours=7))
    assert oracle.rows_of_spark(base) == oracle.rows_of_spark(narrow)


def test_no_feature_newer_than_spine(spark, sf001):
    df = features.point_in_time_join(spark, sf001)
    assert df.where("feature_event_timestamp > event_timestamp").count() == 0
    assert df.count() == spark.read.parquet(f"{sf001}/scoring_spine.parquet").count()


def test_merge_is_order_free(spark):
    rows = [
        Row(k=1, t=T0, created=T0, v=1.0),
        Row(k=1, t=T0 + dt.timedelta(days=1), created=T0, v=2.0),
        Row(k=1, t=T0, created=T0 + dt.timedelta(days=3), v=3.0),  # late correction of an older time
        Row(k=2, t=T0, created=T0, v=4.0),
    ]
    df = spark.createDataFrame(rows)
    one = latest_per_key(df, ["k"], ["t", "created"])
    first = latest_per_key(df.where("v >= 2"), ["k"], ["t", "created"])
    both = merge_latest(first, df.where("v < 2"), ["k"], ["t", "created"])
    assert sorted(one.collect()) == sorted(both.collect())
    assert {r.k: r.v for r in one.collect()} == {1: 2.0, 2: 4.0}


def test_materialize_incremental_equals_one_shot(spark, sf001, tmp_path):
    from vitalspark.operators.materialize import LatestValueStore

    meas = spark.read.parquet(f"{sf001}/measurements.parquet")
    store = LatestValueStore(spark, str(tmp_path / "lv"), ["patient_id"], "event_timestamp", ["created"])
    ends = [dt.datetime(2025, 12, d) for d in (20, 25, 31)]
    for e in ends:
        assert store.materialize(meas, e)
    assert not store.materialize(meas, dt.datetime(2025, 12, 24))  # not after the stored end
    # a new store object continues from the stored end
    again = LatestValueStore(spark, str(tmp_path / "lv"), ["patient_id"], "event_timestamp", ["created"])
    assert again.last_end() == ends[-1]
    oneshot = LatestValueStore(spark, str(tmp_path / "one"), ["patient_id"], "event_timestamp", ["created"],
                               first_window=ends[-1] - ends[0] + dt.timedelta(days=2))
    oneshot.materialize(meas, ends[-1])
    assert oracle.rows_of_spark(store.read()) == oracle.rows_of_spark(oneshot.read())


def test_runs_at_the_same_time_keep_each_others_rows(spark, tmp_path, monkeypatch):
    from vitalspark.operators.materialize import LatestValueStore

    day = lambda d: dt.datetime(2025, 1, d)
    rows = lambda *r: spark.createDataFrame(r, "k long, t timestamp_ntz, v long")
    one, two = (LatestValueStore(spark, str(tmp_path / "lv"), ["k"], "t") for _ in range(2))
    one.materialize(rows((1, day(1), 10), (2, day(1), 10)), day(1))
    write = one.table.write

    def late(*args, **named):
        monkeypatch.setattr(one.table, "write", write)
        two.materialize(rows((2, day(3), 12), (3, day(3), 12)), day(3))
        return write(*args, **named)

    monkeypatch.setattr(one.table, "write", late)
    one.materialize(rows((1, day(2), 11), (2, day(2), 11)), day(2))
    assert {r.k: r.v for r in one.read().collect()} == {1: 11, 2: 12, 3: 12}
    assert one.last_end() == day(3)


def test_training_set_versions_stay_readable(spark, sf001, tmp_path):
    store = str(tmp_path / "ds")
    first = features.build_training_set(spark, sf001, store=store)
    second = features.build_training_set(spark, sf001, store=store)
    assert first.count() == second.count()
    assert features.load_training_set(spark, store, version=1).count() == first.count()
    assert features.load_training_set(spark, store).count() == second.count()


def test_top_complete_patients_errors_when_none(spark, sf001):
    with pytest.raises(LookupError):
        features.top_complete_patients(spark, sf001, end=dt.datetime(2020, 1, 1))
    with pytest.raises(ValueError):
        features.top_complete_patients(spark, sf001, n=0)
