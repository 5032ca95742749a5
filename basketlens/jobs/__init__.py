"""Idempotent batch jobs that read input directories and publish tables."""
