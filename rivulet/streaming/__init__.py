"""Structured Streaming forms of the stateful jobs, with checkpointed state and exactly-once results."""
