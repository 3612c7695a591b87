"""lodestone: data-ingest, table-maintenance and analytics jobs on Spark.

The package is a set of plain functions over Spark DataFrames:

- ``functions``  column expressions (regions, text, JSON, bytes, geometry, XML)
- ``sources``    readers for landed lines, posts, delimited files, JDBC, Avro, shapefiles
- ``sinks``      writers for text, JSON, CSV, Avro, per-record files and JDBC
- ``operators``  set-at-a-time jobs: wide-column cells, keyed upserts, spatial join,
                 PageRank, ordered positions and table maintenance
- ``streaming``  Structured Streaming flows (metric routing, SSN routing, CDC)
- ``plans``      named jobs ``(spark, data_dir) -> DataFrame`` over the project tables
"""

__version__ = "0.1.0"
