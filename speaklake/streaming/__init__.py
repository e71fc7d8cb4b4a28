"""Structured Streaming forms of the beacon and practice jobs."""
