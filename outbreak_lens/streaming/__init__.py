"""Structured Streaming ingests with durable checkpoints."""
