"""Classifiers trained and applied with Spark ML."""
