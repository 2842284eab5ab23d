"""Readers and writers for typed tables, delimited text files and keyed tables that support upserts."""
