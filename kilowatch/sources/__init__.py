"""Declared schemas, readers and file sources."""
