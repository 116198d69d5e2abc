"""moneyflow: account and payment network analytics on Spark.

Operators take and return DataFrames; every job runs on executors. Subpackages:

- ``sources``   declared-schema readers, ingest, change-feed merge, sinks
- ``functions`` Column-level helpers (normalisation, time buckets, hashing)
- ``operators`` feature, rule, graph, model and evaluation operators
- ``plans``     ready-made jobs of the form ``job(spark, data_dir) -> DataFrame``
- ``streaming`` Structured Streaming versions of the core jobs
"""

__version__ = "0.1.0"
