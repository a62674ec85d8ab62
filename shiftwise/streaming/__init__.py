"""Structured Streaming jobs and the idempotent micro-batch merge they use."""
