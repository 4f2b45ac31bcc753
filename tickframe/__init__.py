"""tickframe: market-making analytics on Spark DataFrames.

Every public operator is a function from DataFrames to a DataFrame (or a job that
writes one), built from Spark SQL expressions so that Catalyst can push filters into
the Parquet scans, prune columns and plan the shuffles.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
