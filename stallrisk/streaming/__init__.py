"""Structured Streaming jobs: scoring requests as they arrive, keeping the
registry current as load batches arrive, and hourly request volumes."""
