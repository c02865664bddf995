"""Jobs that write derived tables: exports, a compacted fact table and incremental counts."""
