"""Readers and writers for single large tables, collections of small files, and stored tables."""
