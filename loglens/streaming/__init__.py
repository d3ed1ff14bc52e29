"""Structured Streaming versions of the batch reports.

The streaming queries reuse the batch operators on streaming DataFrames. Every
query keeps its progress and aggregation state in a checkpoint folder, and its
sink is idempotent per micro-batch, so a stop, a crash or a replayed batch
never counts a record twice or loses one.
"""
