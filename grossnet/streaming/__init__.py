"""Structured Streaming jobs that keep clean tables and reports current."""
