"""A retail sales warehouse on PySpark: file ingestion, SCD Type 2 dimensions, data quality gates and data marts."""

__version__ = "0.1.0"
