"""Readers and writers: Parquet tables, intake CSV, snapshots and exports."""
