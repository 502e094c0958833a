"""A layered sales warehouse for a food-truck business, built on PySpark and Parquet.

Landing files are ingested into raw tables, cleaned in staging, merged into a star schema and published as a
monthly report. README.md describes the layers and how to run them.
"""

__version__ = "0.1.0"
