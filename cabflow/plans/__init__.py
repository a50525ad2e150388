"""Runnable jobs. Each public job takes a SparkSession and the folder holding
the input tables (``<root>/<table>.parquet``) and returns a DataFrame."""
