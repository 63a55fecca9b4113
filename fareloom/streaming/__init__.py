"""Structured Streaming jobs that consume message topics, and batch jobs that publish to them."""
