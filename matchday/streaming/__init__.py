"""Structured Streaming jobs that keep the stored marts current as rows arrive."""
