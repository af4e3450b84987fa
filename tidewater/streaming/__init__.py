"""Structured Streaming jobs: running histories, stream-stream joins and a per-batch state fold."""
