"""pedalcube: bike-share trip analytics on Apache Spark.

The package turns monthly bike-share export files into a station table, a
station-to-station distance table and a cleaned trip fact table, and derives
ridership, mileage, fleet and data-quality reports from them.  Every stage is
a DataFrame -> DataFrame function, so Catalyst plans the whole chain and the
same code runs on a laptop and on a cluster.

Layout:

* ``functions``  Column expressions (timestamp parsing, labels, distances).
* ``operators``  Generic relational building blocks (null-aware deletes,
  duplicate audits, dense ids, blocked pair joins, top-k per group).
* ``sources``    Raw feed lines, staging CSV datasets, re-delivered files.
* ``plans``      The trip, station, report and audit dataflows.
* ``streaming``  Structured Streaming versions of ingestion and counts.
* ``jobs``       Ready-made jobs taking ``(spark, tables_dir)``.
"""

__all__ = ["config", "schemas"]
