"""Structured Streaming versions of the staging and loading jobs, with exactly-once semantics."""
