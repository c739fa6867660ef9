"""Readers and writers for declared tables, CSV files, job outputs and keyed upsert tables."""
