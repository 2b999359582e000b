"""Structured Streaming jobs over the sale and delivery streams and the changelog."""
