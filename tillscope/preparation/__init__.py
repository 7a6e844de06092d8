"""Validate raw rows against the schema and build derived shop tables."""
