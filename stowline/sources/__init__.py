"""Readers and writers for files, directories, catalog tables and mutable tables."""
