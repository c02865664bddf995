"""Graph analytics on track and artist relationships."""
