"""Structured Streaming jobs with checkpointed state and idempotent, key-wise upserts."""
