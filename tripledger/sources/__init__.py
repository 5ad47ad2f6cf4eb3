"""Readers and writers: Parquet trip files, the CSV zone lookup, published results."""
