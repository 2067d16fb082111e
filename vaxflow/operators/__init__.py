"""Reusable table operators built from Spark's DataFrame API."""
