"""Readers for tables, stopword lists and stored files."""
