"""Basket and clickstream analytics for an online shop, as Spark jobs."""

__version__ = "0.1.0"
