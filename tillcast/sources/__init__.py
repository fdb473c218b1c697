"""Readers for the landed inputs: Parquet / CSV tables and raw API responses."""
