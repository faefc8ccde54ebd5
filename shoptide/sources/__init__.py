"""Readers for the landed topics, rule table and dimension snapshots, and file sinks."""
