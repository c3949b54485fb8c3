"""Output sinks: Parquet tables that stay consistent when a job is interrupted or rerun."""
