"""Jobs that go back in time: changed training sets, missed batches, weekly retraining."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import oracle
from vitalspark.plans import backfill, replay, training_changes

DAY = dt.timedelta(days=1)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "module,name", [(training_changes, "training_set_changes"), (backfill, "backfill_missed_batches")],
    ids=lambda x: x if isinstance(x, str) else "",
)
def test_job_matches_sql(spark, data_dir, which, module, name):
    root = f"{data_dir}/{which}"
    oracle.assert_same(getattr(module, name)(spark, root), oracle.duck(root), getattr(module, name.upper() + "_SQL"))


def test_known_sets_can_be_loaded_by_date(spark, odd, tmp_path):
    old, new = dt.datetime(2025, 6, 1), dt.datetime(2025, 9, 1)
    store = str(tmp_path / "sets")
    changes = training_changes.training_set_changes(spark, odd, old, new, store)
    before, after = (training_changes.load_known_training_set(spark, store, d) for d in (old, new))
    assert after.count() - before.count() == changes.where("change = 'added'").count() > 0
    assert after.agg(F.max("event_timestamp")).first()[0] <= new
    assert training_changes.training_set_changes(spark, odd, new, new, store).count() == 0
    assert before.count() > 0  # saving one date again leaves the others
    with pytest.raises(ValueError):
        training_changes.training_set_changes(spark, odd, new, old, store)


def test_later_diagnoses_do_not_change_earlier_weeks(spark, odd):
    short = replay.replay_weekly_training(spark, odd, last=dt.datetime(2025, 6, 1))
    whole = replay.replay_weekly_training(spark, odd).where(F.col("train_time") <= F.lit(dt.datetime(2025, 6, 1)))
    rows = [oracle.rows_of_spark(df.select("train_time", "n_train", "n_test", "log_loss", "accuracy"), 6) for df in (short, whole)]
    assert rows[0] == rows[1]
