"""Individual pipeline steps, each run in isolation over a full table to trace the lineage of a value or row."""
