"""Queries and jobs over a folder of tables.

Each public function takes ``(spark, data_dir)`` (plus optional output
locations) and returns the DataFrame the query or job produces.
"""
