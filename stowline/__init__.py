"""PySpark data engineering toolkit: typed ingestion, data lake tables, redaction and streaming."""

__version__ = "0.1.0"
