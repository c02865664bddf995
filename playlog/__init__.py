"""Listening-history analytics on PySpark: load JSON listens into a star schema and query it."""
