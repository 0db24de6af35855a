"""Batch jobs that read files, apply operators and write the results."""
