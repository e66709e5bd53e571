"""Point-in-time analytics on entity-by-period data, built on Spark DataFrames.

The first use is academic records: raw enrollment, attendance, programme and
grade tables become weekly student-by-term feature snapshots, which are then
profiled and fed to MLlib classifiers that score the risk of course withdrawal.

Subpackages:

* ``sources``   -- declared schemas, checked table reads, CSV, JDBC and the
  week-partitioned snapshot store.
* ``functions`` -- column expressions (week numbers, term-code parts, flags).
* ``operators`` -- reusable DataFrame operators: checked broadcast joins,
  semi-join restriction, strictly-earlier and running-window aggregates.
* ``plans``     -- the jobs: extracts, features, snapshots, profiling, model
  preparation, metrics and model training.
* ``streaming`` -- Structured Streaming versions of the label and absence jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
