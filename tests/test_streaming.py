import dataclasses
import glob
import os
import shutil
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

import oracle
from vitalspark.plans import monitoring
from vitalspark.plans import requests as batch_requests
from vitalspark.streaming import lookups, pushes, risk_changes
from vitalspark.streaming import requests as request_stream
from vitalspark.streaming.sinks import parquet_stream


def _split_into_files(spark, source, folder, parts):
    """Copy a table into ``folder`` as ``parts`` Parquet files, one file per write,
    so that the file source sees them arrive one after another."""
    os.makedirs(folder, exist_ok=True)
    table = spark.read.parquet(source)
    df = table.withColumn("_part", F.pmod(F.xxhash64(*table.columns), F.lit(parts)))
    staged = tempfile.mkdtemp(prefix="staged-")
    df.write.partitionBy("_part").parquet(staged + "/t")
    files = []
    for i in range(parts):
        for f in sorted(glob.glob(f"{staged}/t/_part={i}/*.parquet")):
            files.append(f)
    return files


def _arrive(files, folder):
    for f in files:
        shutil.copy(f, os.path.join(folder, f"part-{uuid.uuid4().hex}.parquet"))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_push_stream_matches_sql(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    con = oracle.duck(root)
    latest = pushes.push_measurements_stream(spark, root)
    oracle.assert_same(latest, con, pushes.PUSH_MEASUREMENTS_STREAM_SQL)
    history = pushes.push_offline_history(spark, root)
    oracle.assert_same(history, con, pushes.PUSH_OFFLINE_HISTORY_SQL)


def test_push_stream_boundaries_restart_and_replay(spark, odd):
    source = f"{odd}/measurement_pushes.parquet"
    schema = spark.read.parquet(source).schema
    con = oracle.duck(odd)
    work = tempfile.mkdtemp(prefix="pushes-")
    incoming = f"{work}/incoming"
    files = _split_into_files(spark, source, incoming, 5)
    sinks = pushes.PushSinks.under(f"{work}/sinks")

    def run():
        q = pushes.start_push_stream(parquet_stream(spark, incoming, files_per_trigger=1), sinks)
        q.awaitTermination()

    # Part of the data arrives, the stream stops, the rest arrives and it resumes.
    _arrive(files[:2], incoming)
    run()
    _arrive(files[2:], incoming)
    run()
    latest = sinks.read_latest(spark).select(*schema.names)
    oracle.assert_same(latest, con, pushes.PUSH_MEASUREMENTS_STREAM_SQL)
    oracle.assert_same(sinks.read_history(spark, schema), con, pushes.PUSH_OFFLINE_HISTORY_SQL)
    quarantined = sinks.read_quarantine(spark, schema).count()
    assert quarantined == spark.read.parquet(source).where("patient_id is null").count()

    # A micro-batch handled again writes nothing twice.
    some = spark.read.parquet(source)
    sinks.handle(some, 0)
    history_rows, latest_rows = sinks.read_history(spark, schema).count(), spark.read.parquet(sinks.latest).count()
    sinks.handle(some, 0)
    assert spark.read.parquet(sinks.latest).count() == latest_rows
    assert sinks.read_history(spark, schema).count() == history_rows


def test_late_push_never_replaces_newer(spark):
    # Pushed measurements made up for the test.
    rows = [
        (1, "2025-01-02 00:00:00", "2025-01-02 00:00:00", 100, 30.0, 0.5, 10, 20),
        (1, "2025-01-01 00:00:00", "2025-01-05 00:00:00", 50, None, 0.1, 1, 2),
        (2, "2025-01-01 00:00:00", "2025-01-01 00:00:00", 70, float("nan"), None, None, 3),
        (None, "2025-01-01 00:00:00", "2025-01-01 00:00:00", 1, 1.0, 1.0, 1, 1),
    ]
    schema = (
        "patient_id long, event_timestamp string, created string, Glucose long, BMI double, "
        "DiabetesPedigreeFunction double, Insulin long, SkinThickness long"
    )
    df = spark.createDataFrame(rows, schema).select(
        "patient_id",
        F.to_timestamp_ntz("event_timestamp").alias("event_timestamp"),
        F.to_timestamp_ntz("created").alias("created"),
        "Glucose", "BMI", "DiabetesPedigreeFunction", "Insulin", "SkinThickness",
    )
    sinks = pushes.PushSinks.under(tempfile.mkdtemp(prefix="late-"))
    # The newer row arrives first, the late one in the next micro-batch.
    sinks.handle(df.where("Glucose = 100"), 0)
    sinks.handle(df.where("Glucose <> 100 or patient_id is null"), 1)
    got = {r.patient_id: r for r in sinks.read_latest(spark).collect()}
    assert set(got) == {1, 2}
    assert got[1].Glucose == 100
    assert got[2].BMI is None and got[2].DiabetesPedigreeFunction is None
    assert sinks.read_quarantine(spark, df.schema).count() == 1
    assert sinks.read_history(spark, df.schema).count() == 3


def _sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: (t[0], -1 if t[1] is None else t[1]))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_request_stream_equals_batch_job(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    streamed = request_stream.score_request_stream(spark, root)
    batch = batch_requests.score_request_instances(spark, root)
    assert _sorted_rows(streamed.select(*batch.columns)) == _sorted_rows(batch)


def test_request_stream_copies_boundaries_and_new_model(spark, odd):
    source = f"{odd}/score_requests.parquet"
    work = tempfile.mkdtemp(prefix="requests-")
    incoming = f"{work}/incoming"
    files = _split_into_files(spark, source, incoming, 4)
    # Every request arrives a second time in a later file.
    copies = _split_into_files(spark, source, f"{work}/copies", 2)
    registry = f"{work}/registry"
    spark.read.parquet(f"{odd}/model_registry.parquet").write.parquet(registry)
    sinks = request_stream.RequestSinks.under(f"{work}/sinks", registry)

    def run():
        stream = parquet_stream(spark, incoming, files_per_trigger=1)
        request_stream.start_request_stream(stream, sinks).awaitTermination()

    _arrive(files[:2], incoming)
    run()
    # A new model version (made up for the test: a copy of the newest one under
    # another number) is registered while the stream is stopped between runs.
    newest = (
        spark.read.parquet(f"{odd}/model_registry.parquet")
        .where("model_name = 'diabetes_classifier'")
        .orderBy(F.col("version").cast("long").desc())
        .limit(1)
        .withColumn("version", F.lit("99"))
    )
    newest.write.mode("append").parquet(registry)
    _arrive(files[2:] + copies, incoming)
    run()
    batch = batch_requests.score_request_instances(spark, odd)
    schema = batch.schema
    got = sinks.read(spark, schema)
    assert got.where("model_version not in (12, 99)").count() == 0
    assert got.where("model_version = 99").count() > 0
    assert _sorted_rows(got.drop("model_version")) == _sorted_rows(batch.drop("model_version"))
    assert sinks.read(spark, schema).where("error is not null").count() == spark.read.parquet(
        sinks.rejected
    ).count()


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_append_prediction_batch_matches_sql(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    store = tempfile.mkdtemp(prefix="history-") + "/h"
    df = monitoring.append_prediction_batch(spark, root, store)
    oracle.assert_same(df, oracle.duck(root), monitoring.APPEND_PREDICTION_BATCH_SQL)
    assert spark.read.option("header", True).csv(f"{store}/csv").count() == df.count()
    # One batch is read from its own folder.
    newest = df.agg(F.max("batch_id")).first()[0]
    one = monitoring.open_history(spark, store).read([newest])
    assert one.count() == df.where(F.col("batch_id") == newest).count()
    assert "PartitionFilters: [isnotnull(_batch" in one._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_lookup_stream_matches_sql(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    oracle.assert_same(lookups.stream_latest_lookup(spark, root), oracle.duck(root), lookups.STREAM_LATEST_LOOKUP_SQL)


def test_lookup_stream_uses_new_values_after_restart(spark):
    # Pushed measurements and requests made up for the test.
    columns = ["patient_id", "event_timestamp", "created", "Glucose", "BMI", "DiabetesPedigreeFunction", "Insulin", "SkinThickness"]
    push = lambda day, glucose: spark.sql(
        f"SELECT 1L, timestamp_ntz'2025-01-0{day}', timestamp_ntz'2025-01-0{day}', {glucose}L, 30.0D, 0.5D, CAST(NULL AS BIGINT), 20L"
    ).toDF(*columns)
    requests = spark.sql("SELECT * FROM VALUES (1L, 'a'), (NULL, 'b'), (2L, 'c') AS t(patient_id, tag)")
    work = tempfile.mkdtemp(prefix="lookups-")
    pushed = pushes.PushSinks.under(f"{work}/pushes")
    sinks = lookups.LookupSinks.under(f"{work}/lookups", pushed)

    def arrive(path):
        requests.coalesce(1).write.mode("append").parquet(path)
        lookups.start_lookup_stream(parquet_stream(spark, path), sinks).awaitTermination()

    def found():
        rows = sinks.read(spark, requests.schema).collect()
        return sorted((r.Glucose or 0 for r in rows if r.tag == "a")), len(rows)

    arrive(f"{work}/requests")  # before anything was pushed
    assert found() == ([0], 3)
    pushed.handle(push(1, 100), 0)
    arrive(f"{work}/requests")
    pushed.handle(push(2, 200), 1)
    sinks.handle(requests, 1)  # a replayed micro-batch takes the place of its first run
    arrive(f"{work}/requests")
    assert found() == ([0, 200, 200], 9)


def test_latest_values_are_merged_now_and_then(spark, odd):
    pushed = spark.read.parquet(f"{odd}/measurement_pushes.parquet")
    folder = tempfile.mkdtemp(prefix="merged-")
    sinks = dataclasses.replace(pushes.PushSinks.under(folder), merge_every=2)
    for i in range(5):
        sinks.handle(pushed.where(F.pmod(F.xxhash64("created"), F.lit(5)) == i), i)
    assert sinks.merged_through(spark) == 3
    oracle.assert_same(sinks.read_latest(spark).select(*pushed.columns), oracle.duck(odd), pushes.PUSH_MEASUREMENTS_STREAM_SQL)


def test_risk_changes_stay_current(spark, odd):
    """After every micro-batch the list equals that of all pushes so far, in any order of arrival."""
    source, registry = f"{odd}/measurement_pushes.parquet", spark.read.parquet(f"{odd}/model_registry.parquet")
    work = tempfile.mkdtemp(prefix="risk-")
    incoming = f"{work}/incoming"
    files = _split_into_files(spark, source, incoming, 4)
    con = oracle.duck(odd)
    for arrived in (files[3:], files[1:3], files[:1]):
        _arrive(arrived, incoming)
        sinks = risk_changes.RiskSinks.under(f"{work}/sinks", registry)
        risk_changes.start_risk_stream(parquet_stream(spark, incoming, files_per_trigger=1), sinks).awaitTermination()
        con.execute(f"CREATE OR REPLACE VIEW measurement_pushes AS SELECT * FROM read_parquet('{incoming}/*.parquet')")
        oracle.assert_same(sinks.read(spark), con, risk_changes.STREAM_RISK_CHANGES_SQL)
    sinks.handle(spark.read.parquet(incoming).where("false"), 9)
    sinks.handle(spark.read.parquet(source), 10)  # all pushes once more
    oracle.assert_same(sinks.read(spark), con, risk_changes.STREAM_RISK_CHANGES_SQL)


def test_risk_changes_of_the_regular_tables(spark, sf001):
    oracle.assert_same(risk_changes.stream_risk_changes(spark, sf001), oracle.duck(sf001), risk_changes.STREAM_RISK_CHANGES_SQL)
