"""kassaflow: customer, order and payment analytics for a small web store, on Spark.

Every job is a function from DataFrames to DataFrames built from Spark's own
operators, so the same code runs on a laptop and on a large cluster.

Sub-packages:

* ``sources``   - typed readers for the store tables and request feeds, JSON
                  request decoding, and writers.
* ``functions`` - column expressions: display formatting, strict number parsing,
                  normalised keys and text search.
* ``operators`` - reusable DataFrame operators: skew-safe row numbering and id
                  assignment, product lists, connected components, sessions.
* ``plans``     - the store's queries, reports, data-quality checks and bulk
                  update jobs.
* ``streaming`` - Structured Streaming versions of the intake jobs and monitors.
* ``jobs``      - one entry point per job taking ``(spark, source_folder)``.
"""

__all__ = ["jobs"]
