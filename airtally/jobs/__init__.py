"""Batch jobs that read their inputs once and write the results to tables."""
