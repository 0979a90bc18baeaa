"""vantage: cleaning and exploring tabular data with PySpark.

The package turns three small analyses into Spark jobs that scale with their
tables:

* epidemic reporting over daily case, death and vaccination feeds
  (:mod:`vantage.plans.epidemic`),
* cleaning of a property-sale register (:mod:`vantage.plans.housing`),
* revenue analysis of a film list (:mod:`vantage.plans.films`).

They are built from reusable column functions (:mod:`vantage.functions`),
DataFrame operators (:mod:`vantage.operators`), sources and sinks
(:mod:`vantage.sources`) and streaming jobs (:mod:`vantage.streaming`).
:mod:`vantage.jobs` binds each analysis to tables stored as Parquet under one
folder, one function per query, taking ``(spark, root)``.
"""

__version__ = "0.1.0"
