"""Batch jobs that take paths, validate their input and write their results to tables."""
