"""Input sources: text files, Parquet tables of their lines, and message topics."""
