"""Readers for the star-schema tables, conformed to their declared types."""
