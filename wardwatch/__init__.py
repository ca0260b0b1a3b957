"""wardwatch: municipal complaint analytics on Apache Spark.

The package turns raw complaint intake (files and an event topic) into a
validated operational table, a star-schema warehouse, city/ward/department
KPIs, explainable priority rankings, point-in-time model features, MLlib
severity and resolution-time models, and density-based geographic hotspots.

Every operator is a function from DataFrames to DataFrames so that Catalyst
plans the whole job; runnable jobs that read a table folder live in
``wardwatch.plans`` and ``wardwatch.streaming``.
"""

__version__ = "0.1.0"
