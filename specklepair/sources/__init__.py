"""Readers and writers: Parquet tables, CSV manifests and submissions, image files."""
