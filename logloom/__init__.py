"""logloom: forum access-log analytics on Spark DataFrames.

Raw log lines become a validated request table; reports, traffic metrics,
catalog enrichments, sketches, models and streaming jobs are built on top of
it as plain DataFrame transformations.
"""

__version__ = "0.1.0"
