"""courtside: basketball statistics ingest, warehouse models, reports and data checks on Spark.

The package is a set of DataFrame-to-DataFrame functions plus a few jobs that
read landed data, publish tables and run checks. Everything runs as Spark
plans: no table is collected to the driver.
"""

__all__ = ["session", "schemas"]
