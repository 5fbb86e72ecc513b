"""Structured Streaming jobs whose output is independent of restarts and micro-batch boundaries."""
