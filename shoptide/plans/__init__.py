"""Batch jobs: each takes a session and a warehouse folder and returns a DataFrame."""
