"""serprank: search-ranking analytics on Spark.

Profiles impression logs (one row per query and item shown), measures position
bias, builds group-relative features, trains and evaluates rankers and writes
ranked results, all as distributed DataFrame jobs.
"""

__version__ = "0.1.0"
