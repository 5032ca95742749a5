"""Named queries. Each takes a SparkSession and the shop's data directory and returns a DataFrame.

Queries are thin wrappers that pass the tables to the library. All writes go to scratch storage.
"""
