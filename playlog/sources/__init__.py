"""Readers and writers for tables, the warehouse, landing files and CSV."""
