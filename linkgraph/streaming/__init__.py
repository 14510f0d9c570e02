"""Structured Streaming versions of the link and title pipelines."""
