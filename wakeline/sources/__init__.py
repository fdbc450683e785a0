"""Readers and writers for stored tables, raw text files, results and intermediate tables."""
