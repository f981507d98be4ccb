"""supportlake: investor-support analytics on Spark.

Turns a help-desk ticket snapshot, an investment platform's master data, a
country reference and a ticket status-change feed into a ticket fact table and
a wide analysis table, plus data-quality checks, analyst reports, status-history
views and streaming ingestion.

Layout:

- ``sources``: declared schemas, raw readers and the keyed Parquet table sink.
- ``functions``: column expressions (cleaning, topics, offsets, calendar).
- ``operators``: general DataFrame operators (identity linkage, label matching,
  nearest-event joins, skew-safe ranking and percentiles, graph components,
  sketches, quality checks).
- ``plans``: the domain pipeline built from those operators.
- ``streaming``: Structured Streaming ingestion jobs.
- ``jobs``: one function per published query, taking ``(spark, root)`` where
  ``root`` is the folder holding the raw source files.
"""

__version__ = "0.1.0"
