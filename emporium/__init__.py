"""Order analytics on Spark.

Cleans a marketplace's raw order extracts, joins them into an order-level
master table, reports on it, publishes it as partitioned Parquet (in full or
incrementally) and runs audits, analytics, streaming and model jobs over the
same tables. Every step is a DataFrame transformation built from Spark's own
functions; jobs take the folder holding the raw tables as an argument.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
