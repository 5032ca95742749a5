"""Data sources and sinks: shop tables, CSV feeds, table stores and scratch space."""
