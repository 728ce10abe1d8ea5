"""Readers and writers: input tables, CSV files, relational databases and stored results."""
