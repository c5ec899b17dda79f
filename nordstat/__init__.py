"""nordstat: Nordic public-statistics analytics on Spark.

Landed API responses and bulk extracts are decoded into raw long tables,
cleaned into staging views and combined into mart tables, all as Spark
DataFrame plans (no Python UDFs on the hot path).
"""

__version__ = "0.1.0"
