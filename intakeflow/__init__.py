"""intakeflow: admissions-funnel analytics on Spark.

The input is a log of application status changes at vocational colleges
(one row per status change).  The library turns that log into enriched and
repaired event tables, data-quality scores, conversion and multiple-application
patterns, weekly status stock, postcode catchment, process maps and demo
extracts.  Every operator is a lazy ``DataFrame -> DataFrame`` function built on
Spark's own expressions, so Catalyst prunes columns, pushes filters into the
Parquet scan and plans the shuffles.

Packages:

* ``intakeflow.functions``  column expressions (calendar, status, postcode,
  school-year repair, coordinate conversion)
* ``intakeflow.sources``    readers and writers (event log, lookups, areas,
  raw CSV extracts)
* ``intakeflow.operators``  the table operators
* ``intakeflow.plans``      composite jobs and the ``(spark, data_dir)`` queries
* ``intakeflow.streaming``  the event log read as a stream
"""

__version__ = "0.1.0"
