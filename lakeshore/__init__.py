"""lakeshore: order, sensor, service-metric and catalogue analytics on Spark.

Every job is a function over Spark DataFrames. ``lakeshore.plans`` holds the
ready-made jobs that read the platform's raw tables from a folder;
``lakeshore.operators`` holds the reusable DataFrame -> DataFrame pieces they
are built from; ``lakeshore.streaming`` holds the Structured Streaming jobs.
"""

__version__ = "0.1.0"
