"""Batch jobs that read directories or tables, apply operators and write the results."""
