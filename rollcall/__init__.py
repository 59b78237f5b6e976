"""rollcall: change-data-capture pipelines and attendance reporting on Apache Spark.

The package turns database change events into typed, append-only changelog
tables, rebuilds each table's current state from them, and computes the
attendance mart and the weekly warehouse report on top.  Everything is a
DataFrame function over built-in Spark expressions; jobs that need I/O take
their paths as arguments.

Subpackages:

* ``sources``   -- typed table reads, CSV loads and exports, message streams.
* ``functions`` -- column expressions (calendar weeks, labels, JSON, day lists).
* ``operators`` -- reusable DataFrame operators: version resolution, envelope
  decoding, snapshots, the versioned report table, data-quality audits.
* ``plans``     -- the batch jobs: mart, report, refresh, monitoring.
* ``streaming`` -- Structured Streaming jobs: ingest, current state, monitors.
"""

__version__ = "0.1.0"
