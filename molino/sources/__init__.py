"""Readers and writers: Parquet tables, text files, count tables, model folders."""
