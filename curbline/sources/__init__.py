"""Readers and writers for Parquet tables, CSV feeds, landing files and scratch storage."""
