"""medstrata: layered batch analytics for patient and visit data on Spark.

Raw tables are cleaned into staging views, rolled up into a per-patient
summary mart and checked for duplicate and missing keys. Every step is a
DataFrame or Spark SQL plan, so the same code runs on a laptop or a cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
