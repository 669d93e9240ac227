"""Readers of landed data: payload bodies, batch files and Parquet tables."""
