"""Predefined queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Queries that write output use a new folder under `spark.checkpoint.dir`. To use custom inputs and
outputs, call the underlying operator or job directly.
"""
