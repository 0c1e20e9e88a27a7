"""contrail: airline operations and airport weather analytics on Apache Spark.

The package loads raw on-time flight files, the airport list and station weather
reports into a Parquet star schema, checks what it loaded, and answers questions
about carriers, delays, routes, airports and weather disruption.

Layout:

* ``functions``  column expressions shared by every job (lenient parsing, measures,
  calendar attributes, weather rules).
* ``sources``    readers for the raw landing formats and the Parquet warehouse, and the
  sinks that append, insert-if-absent and upsert.
* ``operators``  table-level building blocks that know nothing about flights
  (first-per-key deduplication, top-k per group, rule reports, JSON answers).
* ``plans``      the analytics and load jobs themselves, as DataFrame plans.
* ``streaming``  the incremental, restartable flight load on Structured Streaming.
* ``jobs``       one ready-to-run entry point per job, taking a warehouse folder;
  ``python -m contrail JOB WAREHOUSE`` runs one from the command line, and
  ``python -m contrail.plans.pipeline`` runs a whole load.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
