"""Schemas for the tables, files and feeds that the jobs read and write."""
