"""Whole batch jobs: each takes a session and a folder of tables."""
