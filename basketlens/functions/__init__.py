"""Spark SQL expression strings shared across operators."""
