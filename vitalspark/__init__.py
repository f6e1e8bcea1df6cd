"""Spark-native data work around a tabular diabetes-risk classifier.

The package turns the jobs of a small single-machine model pipeline into DataFrame
operators that run unchanged on a cluster:

* ``sources``   -- readers and writers: intake CSV lines, request bodies, versioned
  tables, the prediction history and content fingerprints.
* ``functions`` -- column expressions shared by the operators (NaN handling,
  logistic scores, decisions, JSON classification).
* ``operators`` -- DataFrame-in, DataFrame-out building blocks: the point-in-time
  join, latest values per key, dense ids, table profiles, the exact stratified
  split, model fitting and scoring, request validation and monitoring aggregates.
* ``plans``     -- the jobs a data team schedules (ingest, training set, training,
  batch prediction, profiling, monitoring), each reading a folder of Parquet tables.
* ``streaming`` -- Structured Streaming jobs for pushed measurements and scoring
  requests.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
