"""Run the standard queries on raw JSON lines and compare the results with the warehouse."""
