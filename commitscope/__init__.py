"""commitscope: programming-language trends from source-repository activity, on Spark.

The library turns raw commit exports, per-repository language exports and file
listings into activity tables and language-share reports.  Every step is a
DataFrame transformation, so Catalyst plans it and the cluster runs it:

* ``functions``  - column expressions (commit-line parsing, language choice, pair text)
* ``sources``    - readers for the raw tables, shard ranges, pair text and JDBC
* ``sinks``      - CSV/text/Parquet/JDBC writers with safe snapshot semantics
* ``operators``  - DataFrame -> DataFrame building blocks (ingest, joins, aggregates,
  table maintenance, lookups)
* ``plans``      - end-to-end jobs over a folder of input tables
* ``streaming``  - Structured Streaming versions of the ingest and report jobs
"""

__version__ = "0.1.0"
