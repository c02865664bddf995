"""Ingestion of listens into the warehouse, end to end or one stage at a time."""
