"""Structured Streaming versions of the counters, health tracking and alerts."""
