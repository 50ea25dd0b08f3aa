"""Continuous ingestion and velocity on Structured Streaming."""
