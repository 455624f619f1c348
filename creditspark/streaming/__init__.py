"""Structured Streaming jobs that keep the current panel and its monitors up to date."""
