"""Incremental jobs over landed files read as streams."""
