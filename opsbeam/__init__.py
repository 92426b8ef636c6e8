"""opsbeam: operational telemetry analytics on Spark.

Every operator is a function from DataFrames to DataFrames. Jobs in
``opsbeam.plans`` compose them over a folder of Parquet tables.
"""

__version__ = "0.1.0"
