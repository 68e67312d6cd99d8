"""Batch jobs that run operators against a source and a store as of a given time."""
