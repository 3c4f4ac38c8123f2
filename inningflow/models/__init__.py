"""Spark ML models and their storage."""
