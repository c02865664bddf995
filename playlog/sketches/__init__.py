"""Approximations from small mergeable sketches, for metrics that are costly to compute exactly."""
