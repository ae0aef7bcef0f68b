"""Structured Streaming jobs: scoring arriving files, turning notifications
into scoring jobs, and keeping registry and metric state tables current."""
