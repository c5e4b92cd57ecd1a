"""Structured Streaming jobs: incremental import and live aggregates."""
