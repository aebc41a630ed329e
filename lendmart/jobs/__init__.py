"""Batch jobs that read tables, apply transformation plans and write the results."""
