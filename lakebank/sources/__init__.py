"""Readers and writers: landing JSON files, bronze Parquet and silver/gold tables."""
