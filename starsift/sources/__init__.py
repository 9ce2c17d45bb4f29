"""Readers for tables, archives, delimited text and review exports, and storage for results."""
