"""Structured Streaming: a watched folder of CSV files, stateless scoring and
style counts, running per-key totals, and checkpointed sinks."""
