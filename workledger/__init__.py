"""Contribution ledger for volunteer-computing work logs, built on Spark.

The package turns raw hourly work logs into per-person, per-team and
per-platform credit, keeps daily and all-time standings, confirms ruler
results by independent agreement, and reconciles its own tables.

Layout:

* ``sources``   -- table loading, raw log files, file listings, delimited text.
* ``functions`` -- reusable column expressions (parsing, e-mail checks, marks).
* ``operators`` -- DataFrame-to-DataFrame jobs, one per unit of work.
* ``plans``     -- composed jobs (hourly ingest, daily close, verification)
                   and the ``(spark, tables_dir)`` entry points.
* ``streaming`` -- Structured Streaming versions of the ingest jobs.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
