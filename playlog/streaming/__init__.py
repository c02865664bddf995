"""Structured Streaming jobs that update tables incrementally as files arrive.

Each job processes the available data and returns its table, or runs indefinitely if `every` sets
a trigger interval such as "1 minute". Tables and checkpoints are stored in `output`; restarting
with the same `output` resumes from the checkpoint.

Arbitrarily late rows are accepted, so there are no watermarks and state cannot be evicted. Data
that grows with the number of listens is therefore kept in month-partitioned tables rather than
in the state store.
"""
