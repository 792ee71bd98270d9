"""Structured Streaming variants of loading, upserting and monitoring."""
