"""Statistical models of failures, waiting times and volume.

Each model first aggregates the log into counts or other sufficient statistics and iterates on
those, so the log is scanned once regardless of the number of iterations.
"""
