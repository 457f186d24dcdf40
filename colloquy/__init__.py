"""Community influence analytics on Spark.

Reads exported forum communities, posts and nested comment threads, validates
and flattens them, lands them as run-scoped snapshots, merges them into
cumulative tables and scores every author of every community on how often they
contribute and how much engagement they draw over a trailing window.

Sub-packages:

* ``sources``   - table readers, file formats, write modes, landing layout
* ``functions`` - column expressions (epoch conversion, time windows, JSON keys)
* ``operators`` - DataFrame-to-DataFrame operators (merge, extraction, metrics,
  activity reports, threads, graph analysis, sketches)
* ``plans``     - jobs that wire operators to tables: each takes
  ``(spark, tables_dir)`` and returns a DataFrame
* ``streaming`` - Structured Streaming ingest and continuously maintained tables
"""

__version__ = "0.1.0"
