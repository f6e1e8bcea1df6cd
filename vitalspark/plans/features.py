"""Feature jobs over the measurement history: point-in-time joins, latest values and
the named training set.

Every function here takes a Spark session and the folder holding the tables
(``measurements``, ``outcomes``, ``scoring_spine``, ``measurement_pushes``,
``model_registry``) and returns a lazy DataFrame. Jobs that must persist something
(the training set, the latest-value table) write below the session's checkpoint root
unless given a folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.functions.columns import MEASUREMENT_FEATURES, TRAINING_FEATURES, all_present
from vitalspark.operators.asof import TimedRows, match_in_time
from vitalspark.operators.asof import features_as_of as as_of_instant
from vitalspark.operators.asof import point_in_time_join as pit_join
from vitalspark.operators.latest import latest_in_range, lookup_latest as lookup
from vitalspark.operators.materialize import LatestValueStore
from vitalspark.operators.registry import model_feature_list
from vitalspark.operators.views import FeatureView, retrieve_features
from vitalspark.session import job_folder, read_table
from vitalspark.sources.store import VersionedTable

TWO_DAYS = dt.timedelta(days=2)
PUSH_FEATURES = ["Glucose", "BMI", "DiabetesPedigreeFunction", "Insulin", "SkinThickness"]
DEFAULT_MATERIALIZE_ENDS = (
    dt.datetime(2025, 12, 29),
    dt.datetime(2025, 12, 30),
    dt.datetime(2025, 12, 31),
    dt.datetime(2026, 1, 1),
)


def point_in_time_join(
    spark: SparkSession, root: str, ttl: dt.timedelta = TWO_DAYS, bucket: dt.timedelta | None = None
) -> DataFrame:
    """Each scoring-spine row with the patient's newest measurement within ``ttl``."""
    spine = read_table(spark, root, "scoring_spine")
    meas = read_table(spark, root, "measurements")
    return pit_join(
        spine,
        meas,
        keys=["patient_id"],
        spine_time="event_timestamp",
        feature_time="event_timestamp",
        feature_columns=MEASUREMENT_FEATURES,
        ttl=ttl,
        tiebreak=["created"],
        feature_time_alias="feature_event_timestamp",
        bucket=bucket,
    )


POINT_IN_TIME_JOIN_SQL = """
WITH spine AS (SELECT *, row_number() OVER () AS _sid FROM scoring_spine),
m AS (
  SELECT patient_id, event_timestamp, created, Pregnancies, Glucose, BloodPressure,
         SkinThickness, Insulin,
         CASE WHEN isnan(BMI) THEN NULL ELSE BMI END AS BMI,
         CASE WHEN isnan(DiabetesPedigreeFunction) THEN NULL ELSE DiabetesPedigreeFunction END
           AS DiabetesPedigreeFunction,
         Age
  FROM measurements)
SELECT s.patient_id, s.event_timestamp, s.val_to_add, s.val_to_add_2,
       f.event_timestamp AS feature_event_timestamp, f.Pregnancies, f.Glucose,
       f.BloodPressure, f.SkinThickness, f.Insulin, f.BMI, f.DiabetesPedigreeFunction, f.Age
FROM spine s
LEFT JOIN m f
  ON f.patient_id = s.patient_id
 AND f.event_timestamp <= s.event_timestamp
 AND f.event_timestamp >= s.event_timestamp - INTERVAL 2 DAY
QUALIFY row_number() OVER (
  PARTITION BY s._sid ORDER BY f.event_timestamp DESC NULLS LAST, f.created DESC NULLS LAST,
  f.Pregnancies DESC NULLS LAST, f.Glucose DESC NULLS LAST, f.BloodPressure DESC NULLS LAST, f.SkinThickness DESC NULLS LAST, f.Insulin DESC NULLS LAST, f.BMI DESC NULLS LAST, f.DiabetesPedigreeFunction DESC NULLS LAST, f.Age DESC NULLS LAST) = 1
"""


def point_in_time_join_pushes(
    spark: SparkSession, root: str, ttl: dt.timedelta = TWO_DAYS
) -> DataFrame:
    """Each scoring-spine row with the patient's newest pushed measurement within ``ttl``.

    ``created`` does not limit matching: a push that arrived late counts by its event
    time. The push history written by the push stream holds the same rows as the
    pushes table, so this equals the join over that history.
    """
    spine = read_table(spark, root, "scoring_spine")
    pushes = read_table(spark, root, "measurement_pushes")
    return pit_join(
        spine,
        pushes,
        keys=["patient_id"],
        spine_time="event_timestamp",
        feature_time="event_timestamp",
        feature_columns=PUSH_FEATURES,
        ttl=ttl,
        tiebreak=["created"],
        feature_time_alias="feature_event_timestamp",
    )


POINT_IN_TIME_JOIN_PUSHES_SQL = """
WITH spine AS (SELECT *, row_number() OVER () AS _sid FROM scoring_spine),
p AS (
  SELECT patient_id, event_timestamp, created, Glucose,
         CASE WHEN isnan(BMI) THEN NULL ELSE BMI END AS BMI,
         CASE WHEN isnan(DiabetesPedigreeFunction) THEN NULL ELSE DiabetesPedigreeFunction END
           AS DiabetesPedigreeFunction,
         Insulin, SkinThickness
  FROM measurement_pushes)
SELECT s.patient_id, s.event_timestamp, s.val_to_add, s.val_to_add_2,
       f.event_timestamp AS feature_event_timestamp, f.Glucose, f.BMI,
       f.DiabetesPedigreeFunction, f.Insulin, f.SkinThickness
FROM spine s
LEFT JOIN p f
  ON f.patient_id = s.patient_id
 AND f.event_timestamp <= s.event_timestamp
 AND f.event_timestamp >= s.event_timestamp - INTERVAL 2 DAY
QUALIFY row_number() OVER (
  PARTITION BY s._sid ORDER BY f.event_timestamp DESC NULLS LAST, f.created DESC NULLS LAST,
  f.Glucose DESC NULLS LAST, f.BMI DESC NULLS LAST, f.DiabetesPedigreeFunction DESC NULLS LAST, f.Insulin DESC NULLS LAST, f.SkinThickness DESC NULLS LAST) = 1
"""


def features_as_of(
    spark: SparkSession,
    root: str,
    instant: dt.datetime = dt.datetime(2025, 12, 31),
    ttl: dt.timedelta = TWO_DAYS,
) -> DataFrame:
    """Features of every distinct spine patient as of one instant, for batch scoring."""
    spine = read_table(spark, root, "scoring_spine")
    meas = read_table(spark, root, "measurements")
    return as_of_instant(
        spine,
        meas,
        keys=["patient_id"],
        feature_time="event_timestamp",
        feature_columns=MEASUREMENT_FEATURES,
        instant=instant,
        ttl=ttl,
        tiebreak=["created"],
    )


FEATURES_AS_OF_SQL = """
WITH keys AS (SELECT DISTINCT patient_id FROM scoring_spine WHERE patient_id IS NOT NULL),
m AS (
  SELECT patient_id, event_timestamp, created, Pregnancies, Glucose, BloodPressure,
         SkinThickness, Insulin,
         CASE WHEN isnan(BMI) THEN NULL ELSE BMI END AS BMI,
         CASE WHEN isnan(DiabetesPedigreeFunction) THEN NULL ELSE DiabetesPedigreeFunction END
           AS DiabetesPedigreeFunction,
         Age
  FROM measurements
  WHERE event_timestamp BETWEEN TIMESTAMP '2025-12-29 00:00:00' AND TIMESTAMP '2025-12-31 00:00:00'),
best AS (
  SELECT * FROM m
  QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY event_timestamp DESC, created DESC,
    Pregnancies DESC NULLS LAST, Glucose DESC NULLS LAST, BloodPressure DESC NULLS LAST, SkinThickness DESC NULLS LAST, Insulin DESC NULLS LAST, BMI DESC NULLS LAST, DiabetesPedigreeFunction DESC NULLS LAST, Age DESC NULLS LAST) = 1)
SELECT k.patient_id, TIMESTAMP '2025-12-31 00:00:00' AS event_timestamp,
       b.event_timestamp AS feature_event_timestamp, b.Pregnancies, b.Glucose, b.BloodPressure,
       b.SkinThickness, b.Insulin, b.BMI, b.DiabetesPedigreeFunction, b.Age
FROM keys k LEFT JOIN best b ON b.patient_id = k.patient_id
"""


def latest_per_patient(
    spark: SparkSession,
    root: str,
    start: dt.datetime = dt.datetime(2025, 12, 1),
    end: dt.datetime = dt.datetime(2026, 1, 1),
) -> DataFrame:
    """The newest measurement row of each patient with ``start <= event time <= end``."""
    meas = read_table(spark, root, "measurements")
    return latest_in_range(meas, ["patient_id"], "event_timestamp", ["created"], start, end)


LATEST_PER_PATIENT_SQL = """
SELECT * FROM (SELECT patient_id, event_timestamp, created, Pregnancies, Glucose, BloodPressure, SkinThickness,
        Insulin, CASE WHEN isnan(BMI) THEN NULL ELSE BMI END AS BMI,
        CASE WHEN isnan(DiabetesPedigreeFunction) THEN NULL ELSE DiabetesPedigreeFunction END
          AS DiabetesPedigreeFunction,
        Age FROM measurements) m
WHERE event_timestamp BETWEEN TIMESTAMP '2025-12-01 00:00:00' AND TIMESTAMP '2026-01-01 00:00:00'
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY event_timestamp DESC, created DESC,
    Pregnancies DESC NULLS LAST, Glucose DESC NULLS LAST, BloodPressure DESC NULLS LAST, SkinThickness DESC NULLS LAST, Insulin DESC NULLS LAST, BMI DESC NULLS LAST, DiabetesPedigreeFunction DESC NULLS LAST, Age DESC NULLS LAST) = 1
"""


def materialize_latest_values(
    spark: SparkSession,
    root: str,
    ends: Sequence[dt.datetime] = DEFAULT_MATERIALIZE_ENDS,
    store: str | None = None,
    ttl: dt.timedelta = TWO_DAYS,
) -> DataFrame:
    """Run the incremental merge once per end time and return the resulting table.

    Each run covers only event times since the previous run's end (the first run the
    ``ttl`` before its end), merges them into the stored table and publishes a new
    version with its end time. Given an existing ``store`` the runs continue from its
    stored end.
    """
    meas = read_table(spark, root, "measurements")
    table = LatestValueStore(
        spark,
        store or job_folder(spark, "latest_values"),
        keys=["patient_id"],
        time_col="event_timestamp",
        tiebreak=["created"],
        first_window=ttl,
    )
    for end in ends:
        table.materialize(meas, end)
    return table.read()


MATERIALIZE_LATEST_VALUES_SQL = LATEST_PER_PATIENT_SQL.replace(
    "TIMESTAMP '2025-12-01 00:00:00' AND", "TIMESTAMP '2025-12-27 00:00:00' AND"
)


def lookup_latest(
    spark: SparkSession,
    root: str,
    max_age: dt.timedelta | None = None,
    store: str | None = None,
) -> DataFrame:
    """Current feature values of the distinct spine patients from the latest-value table.

    The table is materialized with the default end times unless ``store`` names one
    already kept up to date. An unknown patient gets NULLs; with ``max_age`` a row
    older than the table's last end minus ``max_age`` counts as absent.
    """
    spine = read_table(spark, root, "scoring_spine")
    meas = read_table(spark, root, "measurements")
    table = LatestValueStore(
        spark,
        store or job_folder(spark, "latest_values"),
        keys=["patient_id"],
        time_col="event_timestamp",
        tiebreak=["created"],
        first_window=TWO_DAYS,
    )
    if store is None:
        for end in DEFAULT_MATERIALIZE_ENDS:
            table.materialize(meas, end)
    snapshot = table.read().select("patient_id", "event_timestamp", *MEASUREMENT_FEATURES)
    return lookup(
        spine,
        snapshot,
        ["patient_id"],
        time_col="event_timestamp",
        as_of=table.last_end(),
        max_age=max_age,
    )


LOOKUP_LATEST_SQL = """
WITH keys AS (SELECT DISTINCT patient_id FROM scoring_spine WHERE patient_id IS NOT NULL),
latest AS (
  SELECT patient_id, event_timestamp, Pregnancies, Glucose, BloodPressure, SkinThickness, Insulin,
         CASE WHEN isnan(BMI) THEN NULL ELSE BMI END AS BMI,
         CASE WHEN isnan(DiabetesPedigreeFunction) THEN NULL ELSE DiabetesPedigreeFunction END
           AS DiabetesPedigreeFunction,
         Age
  FROM measurements
  WHERE event_timestamp BETWEEN TIMESTAMP '2025-12-27 00:00:00' AND TIMESTAMP '2026-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY event_timestamp DESC, created DESC,
    Pregnancies DESC NULLS LAST, Glucose DESC NULLS LAST, BloodPressure DESC NULLS LAST, SkinThickness DESC NULLS LAST, Insulin DESC NULLS LAST, BMI DESC NULLS LAST, DiabetesPedigreeFunction DESC NULLS LAST, Age DESC NULLS LAST) = 1)
SELECT k.patient_id, l.event_timestamp, l.Pregnancies, l.Glucose, l.BloodPressure, l.SkinThickness,
       l.Insulin, l.BMI, l.DiabetesPedigreeFunction, l.Age
FROM keys k LEFT JOIN latest l ON l.patient_id = k.patient_id
"""


def retrieve_feature_service(
    spark: SparkSession,
    root: str,
    measurement_ttl: dt.timedelta = TWO_DAYS,
    outcome_ttl: dt.timedelta = TWO_DAYS,
) -> DataFrame:
    """A named bundle of features from two views, each joined point in time on its own.

    The predictor view (the eight measurements, newest by event time then ``created``)
    and the target view (``Outcome``; rows tied on time take the larger label, a NULL
    label counting lowest) are matched in one shuffle of the spine.
    """
    columns = {f: f for f in MEASUREMENT_FEATURES}
    views = [
        TimedRows(read_table(spark, root, "measurements"), "event_timestamp", columns, measurement_ttl, ["created"]),
        TimedRows(read_table(spark, root, "outcomes"), "event_timestamp", {"Outcome": "Outcome"}, outcome_ttl),
    ]
    return match_in_time(read_table(spark, root, "scoring_spine"), views, ["patient_id"], "event_timestamp")


RETRIEVE_FEATURE_SERVICE_SQL = """
WITH spine AS (SELECT *, row_number() OVER () AS _sid FROM scoring_spine),
m AS (
  SELECT patient_id, event_timestamp, created, Pregnancies, Glucose, BloodPressure,
         SkinThickness, Insulin,
         CASE WHEN isnan(BMI) THEN NULL ELSE BMI END AS BMI,
         CASE WHEN isnan(DiabetesPedigreeFunction) THEN NULL ELSE DiabetesPedigreeFunction END
           AS DiabetesPedigreeFunction,
         Age
  FROM measurements),
pm AS (
  SELECT s._sid, f.* EXCLUDE (patient_id, event_timestamp, created)
  FROM spine s JOIN m f
    ON f.patient_id = s.patient_id AND f.event_timestamp <= s.event_timestamp
   AND f.event_timestamp >= s.event_timestamp - INTERVAL 2 DAY
  QUALIFY row_number() OVER (PARTITION BY s._sid ORDER BY f.event_timestamp DESC, f.created DESC,
    f.Pregnancies DESC NULLS LAST, f.Glucose DESC NULLS LAST, f.BloodPressure DESC NULLS LAST, f.SkinThickness DESC NULLS LAST, f.Insulin DESC NULLS LAST, f.BMI DESC NULLS LAST, f.DiabetesPedigreeFunction DESC NULLS LAST, f.Age DESC NULLS LAST) = 1),
po AS (
  SELECT s._sid, o.Outcome
  FROM spine s JOIN outcomes o
    ON o.patient_id = s.patient_id AND o.event_timestamp <= s.event_timestamp
   AND o.event_timestamp >= s.event_timestamp - INTERVAL 2 DAY
  QUALIFY row_number() OVER (
    PARTITION BY s._sid ORDER BY o.event_timestamp DESC, o.Outcome DESC NULLS LAST) = 1)
SELECT s.patient_id, s.event_timestamp, s.val_to_add, s.val_to_add_2, pm.Pregnancies, pm.Glucose,
       pm.BloodPressure, pm.SkinThickness, pm.Insulin, pm.BMI, pm.DiabetesPedigreeFunction, pm.Age,
       po.Outcome
FROM spine s LEFT JOIN pm ON pm._sid = s._sid LEFT JOIN po ON po._sid = s._sid
"""


VIEWS = (
    FeatureView("predictors", "measurements", "event_timestamp", tuple(MEASUREMENT_FEATURES), TWO_DAYS),
    FeatureView("pushes", "measurement_pushes", "event_timestamp", tuple(PUSH_FEATURES), TWO_DAYS),
    FeatureView(
        "predictions", "prediction_log", "prediction_timestamp",
        ("prediction", "probability_class_0", "probability_class_1", "model_version"), dt.timedelta(days=30),
    ),
)
WANTED = ("predictors:Glucose", "predictors:BMI", "pushes:Glucose", "pushes:BMI", "predictions:probability_class_1")


def retrieve_declared_views(
    spark: SparkSession, root: str, views: Sequence[FeatureView] = VIEWS, wanted: Sequence[str] = WANTED
) -> DataFrame:
    """Features of declared views for every scoring-spine row, asked for as ``view:feature``."""
    spine = read_table(spark, root, "scoring_spine").select("patient_id", "event_timestamp")
    return retrieve_features(spine, "event_timestamp", views, wanted, lambda name: read_table(spark, root, name))


def _view_sql(table: str, time: str, days: int, recorded: str, fields: dict[str, str]) -> str:
    values = ", ".join(f"CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c} END AS {n}" for n, c in fields.items())
    newest = ", ".join(f"{c} DESC NULLS LAST" for c in ("t", *([recorded] if recorded else []), *fields))
    return f"""
  SELECT s.id, f.* FROM spine s JOIN (SELECT patient_id AS p, {time} AS t, {recorded + "," if recorded else ""} {values} FROM {table}) f
  ON f.p = s.patient_id AND f.t BETWEEN s.event_timestamp - INTERVAL {days} DAY AND s.event_timestamp
  QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY {newest}) = 1"""


RETRIEVE_DECLARED_VIEWS_SQL = f"""
WITH spine AS (SELECT patient_id, event_timestamp, row_number() OVER () AS id FROM scoring_spine),
a AS ({_view_sql("measurements", "event_timestamp", 2, "created", {"predictors__Glucose": "Glucose", "predictors__BMI": "BMI"})}),
b AS ({_view_sql("measurement_pushes", "event_timestamp", 2, "created", {"pushes__Glucose": "Glucose", "pushes__BMI": "BMI"})}),
c AS ({_view_sql("prediction_log", "prediction_timestamp", 30, "", {"predictions__probability_class_1": "probability_class_1"})})
SELECT patient_id, event_timestamp, predictors__Glucose, predictors__BMI, pushes__Glucose, pushes__BMI, predictions__probability_class_1
FROM spine LEFT JOIN a USING (id) LEFT JOIN b USING (id) LEFT JOIN c USING (id)
"""


def training_set(spark: SparkSession, root: str, ttl: dt.timedelta = TWO_DAYS) -> DataFrame:
    """Every outcome row with the patient's newest measurement features within ``ttl``."""
    outcomes = read_table(spark, root, "outcomes").select("patient_id", "event_timestamp", "Outcome")
    meas = read_table(spark, root, "measurements")
    return pit_join(
        outcomes,
        meas,
        keys=["patient_id"],
        spine_time="event_timestamp",
        feature_time="event_timestamp",
        feature_columns=TRAINING_FEATURES,
        ttl=ttl,
        tiebreak=["created"],
    )


def build_training_set(
    spark: SparkSession,
    root: str,
    name: str = "diabetes_training",
    store: str | None = None,
    ttl: dt.timedelta = TWO_DAYS,
) -> DataFrame:
    """Build the point-in-time training set and save it as the next version of ``name``.

    Run daily after ingest. Older versions stay readable through
    :func:`load_training_set`; the returned frame is the saved version read back.
    """
    datasets = VersionedTable(spark, f"{store or job_folder(spark, 'datasets')}/{name}")
    commit = datasets.write(training_set(spark, root, ttl), meta={"name": name})
    return datasets.read(commit.version)


def load_training_set(
    spark: SparkSession, store: str, name: str = "diabetes_training", version: int | None = None
) -> DataFrame:
    """The newest saved version of a training set, or a pinned one."""
    return VersionedTable(spark, f"{store}/{name}").read(version)


BUILD_TRAINING_SET_SQL = """
WITH spine AS (SELECT *, row_number() OVER () AS _sid FROM outcomes),
m AS (
  SELECT patient_id, event_timestamp, created,
         CASE WHEN isnan(DiabetesPedigreeFunction) THEN NULL ELSE DiabetesPedigreeFunction END
           AS DiabetesPedigreeFunction,
         CASE WHEN isnan(BMI) THEN NULL ELSE BMI END AS BMI,
         SkinThickness, Insulin, Glucose
  FROM measurements)
SELECT s.patient_id, s.event_timestamp, s.Outcome, f.DiabetesPedigreeFunction, f.BMI,
       f.SkinThickness, f.Insulin, f.Glucose
FROM spine s
LEFT JOIN m f
  ON f.patient_id = s.patient_id
 AND f.event_timestamp <= s.event_timestamp
 AND f.event_timestamp >= s.event_timestamp - INTERVAL 2 DAY
QUALIFY row_number() OVER (
  PARTITION BY s._sid ORDER BY f.event_timestamp DESC NULLS LAST, f.created DESC NULLS LAST,
  f.DiabetesPedigreeFunction DESC NULLS LAST, f.BMI DESC NULLS LAST, f.SkinThickness DESC NULLS LAST, f.Insulin DESC NULLS LAST, f.Glucose DESC NULLS LAST) = 1
"""


def derive_features(df: DataFrame, derived: Mapping[str, Column]) -> DataFrame:
    """Add row-wise derived features, each a column expression over the row."""
    return df.withColumns(dict(derived))


def derive_request_features(spark: SparkSession, root: str, ttl: dt.timedelta = TWO_DAYS) -> DataFrame:
    """Stored features plus request-time values, after the point-in-time join.

    The spine carries two request-time values (``val_to_add``, ``val_to_add_2``); the
    derived features add them to stored measurements, the way an on-demand feature
    combines a stored rate with a value known only when the request arrives.
    """
    joined = point_in_time_join(spark, root, ttl)
    return derive_features(
        joined,
        {
            "glucose_plus_val_to_add": F.col("Glucose") + F.col("val_to_add"),
            "bmi_plus_val_to_add_2": F.col("BMI") + F.col("val_to_add_2"),
        },
    )


DERIVE_REQUEST_FEATURES_SQL = f"""
SELECT *, Glucose + val_to_add AS glucose_plus_val_to_add, BMI + val_to_add_2 AS bmi_plus_val_to_add_2
FROM ({POINT_IN_TIME_JOIN_SQL})
"""


def top_complete_patients(
    spark: SparkSession,
    root: str,
    end: dt.datetime = dt.datetime(2026, 1, 1),
    n: int = 50,
    features: Sequence[str] | None = None,
    window: dt.timedelta = TWO_DAYS,
) -> DataFrame:
    """The ``n`` highest patient ids whose latest row is complete for the model.

    The latest row per patient is taken among event times in ``[end - window, end]``;
    a patient qualifies when every listed feature of that row is present (an older
    complete row does not help). No qualifying patient is an error.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    meas = read_table(spark, root, "measurements")
    if features is None:
        features = model_feature_list(read_table(spark, root, "model_registry"))
    latest = latest_in_range(meas, ["patient_id"], "event_timestamp", ["created"], end - window, end)
    chosen = (
        latest.where(all_present(latest, list(features)))
        .select("patient_id")
        .orderBy(F.col("patient_id").desc())
        .limit(n)
    )
    return require_rows(chosen, "patient with complete latest values")


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail when ``df`` is empty (one row is fetched to check)."""
    if not df.take(1):
        raise LookupError(f"no {what}")
    return df


TOP_COMPLETE_PATIENTS_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT patient_id, event_timestamp, created, Pregnancies, Glucose, BloodPressure, SkinThickness,
        Insulin, CASE WHEN isnan(BMI) THEN NULL ELSE BMI END AS BMI,
        CASE WHEN isnan(DiabetesPedigreeFunction) THEN NULL ELSE DiabetesPedigreeFunction END
          AS DiabetesPedigreeFunction,
        Age FROM measurements) m
  WHERE event_timestamp BETWEEN TIMESTAMP '2025-12-30 00:00:00' AND TIMESTAMP '2026-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY event_timestamp DESC, created DESC,
    Pregnancies DESC NULLS LAST, Glucose DESC NULLS LAST, BloodPressure DESC NULLS LAST, SkinThickness DESC NULLS LAST, Insulin DESC NULLS LAST, BMI DESC NULLS LAST, DiabetesPedigreeFunction DESC NULLS LAST, Age DESC NULLS LAST) = 1)
SELECT patient_id FROM latest
WHERE BMI IS NOT NULL AND DiabetesPedigreeFunction IS NOT NULL
  AND Glucose IS NOT NULL AND Insulin IS NOT NULL AND SkinThickness IS NOT NULL
ORDER BY patient_id DESC LIMIT 50
"""
