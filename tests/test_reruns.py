"""Jobs run again on a lasting store, and inputs that earlier readings took wrongly."""

import datetime as dt

from vitalspark.operators import validation
from vitalspark.plans import scoring
from vitalspark.sources.fingerprint import fingerprint
from vitalspark.streaming.requests import score_request_stream


def test_bodies_are_exactly_one_json_value(spark):
    # request bodies made up for the test
    bodies = {"a": '{"A": 1} junk', "b": '{"A": 1}}', "c": '{"A": 1, "A": 2}', "d": ' {"A": 3} ', "e": '{"A": 1}, 2', "f": "", "g": None}
    requests = spark.createDataFrame(list(bodies.items()), "request_id string, body string")
    got = {r.request_id: r.error for r in validation.validate_strict(requests, ["A"]).collect()}
    assert got == {"a": "empty", "b": "empty", "c": None, "d": None, "e": "empty", "f": "empty", "g": "empty"}


def test_numbers_of_any_length_are_valid(spark):
    # request bodies made up for the test
    numbers = ["9" * 1200, "-" + "9" * 1200, "0." + "3" * 1200, "7" * 1200 + "." + "7" * 1200]
    requests = spark.createDataFrame([(str(i), f'{{"A": {n}}}') for i, n in enumerate(numbers)], "request_id string, body string")
    assert [r.error for r in validation.validate_strict(requests, ["A"]).collect()] == [None] * len(numbers)


def test_fingerprint_sees_microseconds(spark):
    at = dt.datetime(2026, 1, 1, 0, 0, 0, 5)
    prints = {
        fingerprint(spark.createDataFrame([(t,)], f"t {kind}")).first().fingerprint
        for kind in ("timestamp", "timestamp_ntz")
        for t in (at, at + dt.timedelta(microseconds=1))
    }
    assert len(prints) == 4


def test_batch_again_and_for_an_earlier_end(spark, sf001, tmp_path):
    folder, end = str(tmp_path), dt.datetime(2025, 12, 1)
    fresh = scoring.batch_predict(spark, sf001, end=end, batch_id="x").select("patient_id").collect()
    for _ in range(2):
        scoring.batch_predict(spark, sf001, batch_id="y", store=folder)
    late = scoring.batch_predict(spark, sf001, end=end, batch_id="z", store=folder).select("patient_id").collect()
    assert sorted(late) == sorted(fresh)
